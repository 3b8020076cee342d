"""Every batch job runs on the small tables with nulls, repeated rows and repeated keys."""

import pytest

from roostline.plans import  status


def test_one_row_per_coop_in_live_views(spark, odd):
    for df in (status.telemetry_latest(spark, odd), status.coop_status(spark, odd)):
        assert df.groupBy("coop_id").count().where("count > 1").count() == 0
