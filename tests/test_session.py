"""Tests for running a query plan in a session with its own configuration."""

from claimtrail.session import clone_session, bind_to_session


def test_cloned_session_inherits_runtime_config_and_runs_parent_plans(spark):
    parent = clone_session(spark, {"fs.example.endpoint": "near"})
    # Mimic how builder.getOrCreate() applies its options to an existing session.
    parent._jsparkSession.sessionState().conf().setConfString(
        "spark.executor.memory", "9g"
    )
    child = clone_session(
        parent,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    )
    assert child.conf.get("fs.example.endpoint") == "near"
    assert (
        bind_to_session(child, parent.range(9).repartition("id")).rdd.getNumPartitions()
        == 3
    )
