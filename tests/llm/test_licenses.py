import random
import re

import pytest

from roostline.llm import jobs
from roostline.llm.licenses import find_licenses
from roostline.llm.scratch import stored

FILES, TEXTS = "file_id long, repo_id long, path string, content string, licenses string", "text_id long, license_id string, kind string, text string"
NAMES = re.compile(r"(licen[sc]e|copying)([.-].*)?", re.IGNORECASE)


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def runs(found, width):
    return {tuple(found[i : i + width]) for i in range(len(found) - width + 1)}


def expected(files, texts):
    """The same rules, file by file."""
    own = {}
    for file_id, _, _, content in files:
        names = set()
        for _, license_id, _, text in texts:
            width = min(5, len(words(text)))
            wanted = runs(words(text), width) if width else set()
            if wanted and len(wanted & runs(words(content), width)) * 10 >= 9 * len(wanted):
                names.add(license_id)
            for line in re.findall(r"spdx-license-identifier:([^\r\n]*)", content or "", re.IGNORECASE):
                if license_id.lower() in re.split(r"[\s()]+", "-" + line.lower())[1:]:
                    names.add(license_id)
        own[file_id] = sorted(names)
    granted = {}
    for file_id, repo_id, path, _ in files:
        if path is not None and NAMES.fullmatch(path.rsplit("/", 1)[-1]) and own[file_id]:
            granted.setdefault((repo_id, tuple(path.split("/")[:-1])), set()).update(own[file_id])
    result = {}
    for file_id, repo_id, path, _ in files:
        result[file_id] = (own[file_id], "file") if own[file_id] else ([], "none")
        folder = None if path is None or repo_id is None else tuple(path.split("/")[:-1])
        while not own[file_id] and folder is not None:
            if (repo_id, folder) in granted:
                result[file_id] = (sorted(granted[repo_id, folder]), "directory")
                break
            folder = folder[:-1] if folder else None
    return result


def found(rows):
    return {r.file_id: (r.licenses, r.origin) for r in rows}


def made_up_repositories():
    """Invented licences and files that hold them whole, in part, reworded, or as a tag."""
    pick = random.Random(9)
    vocabulary = [f"wort{i}é" for i in range(60)]
    texts = [(i, f"Own-{i // 2}.0", "text", " ".join(pick.choices(vocabulary, k=n))) for i, n in enumerate([80, 12, 60, 9, 5, 3, 1, 0])]
    files = []
    for i in range(250):
        chosen = [w for w in (pick.choice(texts)[3] if pick.random() < 0.6 else "").split() if pick.random() < pick.choice([1, 1, 0.99, 0.9])]
        content = "\n * ".join([" ".join(pick.choices("abcdef", k=9)), *chosen, "end"]).upper()
        if pick.random() < 0.15:
            content += pick.choice(["\n# SPDX-License-Identifier: (own-1.0 OR X)", "\nspdx-license-identifier:Own-2.0", "\n// SPDX-License-Identifier: OWN-3.0\r\nown-0.0"])
        folder = "/".join(pick.choices(["a", "b"], k=pick.randrange(4)))
        name = pick.choice(["LICENSE", "licence.md", "Copying-old", "licenses", "x.py", "y.c", "z.c"])
        files.append((i, pick.choice([1, 1, 2, None]), None if i == 7 else f"{folder}/{name}".lstrip("/"), pick.choice([content, content, content, None, ""])))
    return files, texts


def test_equals_the_rules_applied_file_by_file(spark):
    files, texts = made_up_repositories()
    table = spark.createDataFrame([(*f, "x") for f in files], FILES).repartition(3)
    want = expected(files, texts)
    assert len({origin for _, origin in want.values()}) == 3
    assert found(find_licenses(table, spark.createDataFrame(texts, TEXTS)).collect()) == want


def test_job_on_stored_tables(spark, sf001):
    files = [tuple(r) for r in spark.read.parquet(f"{sf001}/source_files.parquet").select("file_id", "repo_id", "path", "content").collect()]
    texts = [tuple(r) for r in spark.read.parquet(f"{sf001}/licence_texts.parquet").select("text_id", "license_id", "kind", "text").collect()]
    assert found(jobs.source_licenses(spark, sf001).collect()) == expected(files, texts)


@pytest.mark.parametrize("texts", [[], [(1, "A", "text", "")]])
def test_empty_catalogue_repeated_rows_and_no_files(spark, texts):
    catalogue = spark.createDataFrame(texts, TEXTS)
    rows = [(1, 1, "LICENSE", "some words", None)] * 2
    assert [r.origin for r in find_licenses(spark.createDataFrame(rows, FILES), catalogue).collect()] == ["none"] * 2
    assert find_licenses(spark.createDataFrame([], FILES), catalogue).count() == 0


def test_common_sentences_do_not_pair_every_file_with_every_template(spark, monkeypatch):
    kept = []

    def counted(df, name):
        kept.append(stored(df, name))
        return kept[-1]

    monkeypatch.setattr("roostline.llm.licenses.stored", counted)
    common = " ".join(f"shared{i}" for i in range(60))
    own = [" ".join(f"own{n}x{i}" for i in range(30)) for n in range(40)]
    templates = spark.createDataFrame([(f"L{n}", f"{common} {own[n]}") for n in range(40)], "license_id string, text string")
    files = [(n, 1, f"f{n}", f"{common} {own[n]} code{n}" if n < 5 else f"{common} code{n}") for n in range(50)]
    found = find_licenses(spark.createDataFrame(files, "file_id long, repo_id long, path string, content string"), templates).collect()
    assert {r.file_id: r.licenses for r in found} == {n: [f"L{n}"] if n < 5 else [] for n in range(50)}
    assert max(df.count() for df in kept) <= (50 + 40) * 90  # and not 50 * 40 * 56
