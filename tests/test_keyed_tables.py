import glob
import os
import tempfile

from pyspark.sql import functions as F

from stratum.sources import keyed
from stratum.streaming import customers


def _files(folder):
    return set(glob.glob(os.path.join(folder, "data", "**", "*.parquet"), recursive=True))


def _made_up_customers(spark, n):
    return spark.range(n).select(
        F.concat(F.lit("C-"), "id").alias("customer_id"), F.lit("Ada").alias("name"), F.lit(1).alias("tier"), F.lit("NO").alias("country_code"),
        F.lit(None).cast("timestamp").alias("signup_at"), F.lit(None).cast("timestamp").alias("updated_at"), F.lit(0).cast("long").alias("version"))


def test_a_merge_rewrites_only_the_parts_it_touches(spark):
    folder, rows = tempfile.mkdtemp(prefix="keyed-"), _made_up_customers(spark, 500)
    keyed.create(rows, folder, ["customer_id"], parts=16)
    before, listed = _files(folder), keyed._listed(spark, folder)
    change = rows.where("customer_id = 'C-7'").drop("signup_at").withColumns({"tier": F.lit(2), "version": F.lit(3).cast("long")})
    keyed.merge(change, folder, ["customer_id"], rows, customers.merged, parts=16)
    after = keyed._listed(spark, folder)
    assert len(listed) == 16 and sum(after[p] != listed[p] for p in listed) == 1
    assert len(_files(folder) - before) == 1 and before < _files(folder)
    found = {r.customer_id: r.tier for r in keyed.current(rows, folder).collect()}
    assert found == {f"C-{i}": 2 if i == 7 else 1 for i in range(500)}


def test_an_unfinished_merge_changes_nothing(spark):
    folder, rows = tempfile.mkdtemp(prefix="keyed-"), _made_up_customers(spark, 20)
    keyed.create(rows, folder, ["customer_id"], parts=4)
    rows.withColumn("__part", F.lit(0)).write.partitionBy("__part").parquet(f"{folder}/data/v-9999")
    assert keyed.current(rows, folder).count() == 20
    keyed.merge(rows.limit(0), folder, ["customer_id"], rows, customers.merged, parts=4)
    assert keyed.current(rows, folder).count() == 20


def test_empty_table(spark):
    folder, none = tempfile.mkdtemp(prefix="keyed-"), _made_up_customers(spark, 0)
    keyed.create(none, folder, ["customer_id"])
    assert keyed.exists(spark, folder) and keyed.current(none, folder).count() == 0
