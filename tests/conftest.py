import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from leadflow.session import build_session
    s = build_session("leadflow-tests", master="local[4]", shuffle_partitions=4,
                      extra={"spark.driver.memory": "4g",
                             "spark.sql.autoBroadcastJoinThreshold": "10485760"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()
