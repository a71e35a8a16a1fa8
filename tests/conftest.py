import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
sys.path.insert(0, str(ROOT))
sys.path.insert(0, str(Path(__file__).resolve().parent))


from samples import data_root


@pytest.fixture(scope="session")
def spark():
    from bazaar.session import build_session

    extra = {}
    from pyspark import SparkConf

    if not SparkConf().get("spark.checkpoint.dir", None):
        # Tests run on one machine, so a local scratch folder stands in for shared storage.
        extra["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="bazaar-test-ckpt-")
    session = build_session("local[4]", "bazaar-tests", shuffle_partitions=4, extra=extra)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")
