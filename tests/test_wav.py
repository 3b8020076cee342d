import io
import wave

import numpy as np
from helpers import ts

from roostline.sources import wav


def recording(samples, rate=100, channels=1):
    out = io.BytesIO()
    with wave.open(out, "wb") as w:
        w.setnchannels(channels)
        w.setsampwidth(2)
        w.setframerate(rate)
        w.writeframes(np.asarray(samples, dtype="<i2").tobytes())
    return out.getvalue()


def test_every_recording_gives_frames_or_a_reason(spark):
    start = ts("2026-12-01 00:00:00")
    files = {
        "whole": recording(range(400)),
        "tail": recording(range(250)),
        "short": recording(range(10)),
        "empty": recording([]),
        "stereo": recording(range(800), channels=2),
        "broken": b"not a recording",
        "stranger": recording(range(200)),
    }
    recordings = spark.createDataFrame([(p, bytearray(c)) for p, c in files.items()], "path string, content binary")
    catalog = spark.createDataFrame([(p, 7, start) for p in files if p != "stranger"], "audio_path string, coop_id long, timestamp timestamp")
    rows = wav.audio_frames(recordings, catalog, 2.0).collect()
    assert len({r.frame_id for r in rows}) == len(rows)
    frames = [r for r in rows if r.reason is None]
    assert sorted((r.time.second, r.samples[1] * 32768) for r in frames) == [(0, 1.0), (0, 1.0), (2, 201.0)]
    assert sorted(r.reason for r in rows if r.reason) == ["not_in_catalog", "not_mono_pcm16", "short_tail", "short_tail", "short_tail", "unreadable"]
    assert all(r.samples is None for r in rows if r.reason)
