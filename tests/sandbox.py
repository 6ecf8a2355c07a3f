"""Per-test environment with an isolated Spark session and temporary directory."""

import os
from pathlib import Path

import pytest

from linkfold.plans.buckets import BUCKET_SETTING
from linkfold.plans.joins import BROADCAST_SETTING, HOT_KEY_SETTING
from linkfold.sources.tables import create_local_table

LIMIT_PROFILES = {
    "roomy": {},
    # Low thresholds force small graphs onto large-scale code paths: salted joins and many buckets.
    "cramped": {
        BUCKET_SETTING: 60,
        BROADCAST_SETTING: 0,
        HOT_KEY_SETTING: 10,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    },
}

parametrize_limits = pytest.mark.parametrize("limits", LIMIT_PROFILES)
cramped = pytest.mark.parametrize("limits", ["cramped"])


class Sandbox:
    def __init__(self, shared_session, tmp_path, limits):
        self.spark = shared_session.newSession()
        self.tmp_path = tmp_path
        self.limits = limits
        self.configure(LIMIT_PROFILES[limits])

    @property
    def data_root(self):
        return Path(os.environ["TEST_DATA_DIR"])

    def configure(self, settings):
        for key, value in settings.items():
            self.spark.conf.set(key, str(value))

    def edge_table(self, rows, extra_fields=""):
        schema = "src bigint, dst bigint" + (
            f", {extra_fields}" if extra_fields else ""
        )
        return create_local_table(self.spark, rows, schema).coalesce(2)

    def data_folder(self, **tables):
        for table_name, df in tables.items():
            df.write.parquet(str(self.tmp_path / f"{table_name}.parquet"))
        return str(self.tmp_path)
