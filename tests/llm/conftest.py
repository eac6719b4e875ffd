import pytest

from playcast.llm.corpus import BROADCAST_LIMIT_SETTING
from playcast.sources.folders import materialize
from tests.llm import corpora


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "4"})


@pytest.fixture
def no_broadcasts(configure):
    """Disable broadcast joins to simulate tables that are too large to broadcast."""
    configure(
        {BROADCAST_LIMIT_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )


@pytest.fixture(scope="session")
def odd_docs(spark):
    return materialize(corpora.make_edge_case_corpus(spark))


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return materialize(odd_docs.limit(0))


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain
