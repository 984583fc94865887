"""Jobs that need a derived table many times compute it once."""

from pyspark.sql import functions as F

from roadflow.operators import  trajectories
from roadflow.plans import trajectory_jobs
from roadflow.schemas import TRAJECTORY_SCHEMA


def counted(df, column):
    """``df`` and a counter of how often values of one of its columns are computed."""
    reads = df.sparkSession.sparkContext.accumulator(0)

    def read(value):
        reads.add(1)
        return value

    return df.withColumn(column, F.udf(read, df.schema[column].dataType).asNondeterministic()(column)), reads


def test_published_messages_are_parsed_once(spark, sf001, capsys):
    trajectory_jobs.publish_positions(spark, sf001).explain()
    assert capsys.readouterr().out.count("from_json(") == 1


def test_round_trip_check_parses_messages_once(spark, sf001, capsys):
    trajectory_jobs.message_roundtrip_check(spark, sf001).explain()
    assert capsys.readouterr().out.count("from_json(") == 1


def test_visits_bring_platoons_together_once(spark, capsys):
    trajectories.link_visits(spark.createDataFrame([], TRAJECTORY_SCHEMA)).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
