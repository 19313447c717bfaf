import os

from pyspark.sql import functions as F

from tests.compare import spark_rows
from usagebook.plans import charging
from usagebook.plans.statements import itemised_statement
from usagebook.sources.tables import new_run_dir


def test_again_on_the_written_state(spark, root):
    """A second statement finds nothing to record or price and itemises the same rows."""
    folder = os.path.join(root, "sf0.001")
    outs = new_run_dir(spark, "test-recording"), new_run_dir(spark, "test-pricing")
    first = sorted(spark_rows(itemised_statement(spark, folder, outs=outs)), key=str)
    nothing = new_run_dir(spark, "test-recording")
    again = itemised_statement(spark, folder, runs=outs, outs=(nothing, new_run_dir(spark, "test-pricing")))
    assert sorted(spark_rows(again), key=str) == first
    assert not os.path.exists(nothing)


def test_priced_facts_are_dealt_out_by_resource(spark, root, monkeypatch):
    """Each task hands on its priced facts with the hours of a resource next to each other."""
    tasks, write = {}, charging.write_table

    def watched(df, folder, name, **how):
        if name == "usage_measurement":
            for row in df.select(F.spark_partition_id().alias("task"), "resource_natural_id").collect():
                tasks.setdefault(row.task, []).append(row.resource_natural_id)
        return write(df, folder, name, **how)

    monkeypatch.setattr(charging, "write_table", watched)
    itemised_statement(spark, os.path.join(root, "sf0.001"))
    assert tasks and all(ids == sorted(ids) for ids in tasks.values())
