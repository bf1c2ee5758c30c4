import glob
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from stratum.plans import taxi, taxi_layout


def test_a_date_or_a_zone_touches_few_parts(spark, sf01):
    parts = taxi_layout.trip_layout(spark, sf01).toPandas()
    trips = taxi.silver(spark, sf01).select(F.to_date(taxi.PICKUP).alias("day"), "pickup_zone").toPandas()
    assert len(parts) >= 64 and parts["trip_count"].min() > 0 and parts["trip_count"].sum() == len(trips)
    assert parts["part_id"].is_unique

    def touched(first, last, values):
        return sum(parts.loc[(parts[first] <= v) & (parts[last] >= v), "trip_count"].sum() for v in values) / len(values) / len(trips)

    assert touched("first_date", "last_date", trips["day"].unique()) < 1 / 3
    assert touched("first_zone", "last_zone", trips["pickup_zone"].dropna().unique()) < 1 / 3


def test_filters_skip_most_row_groups(spark, sf01):
    folder = tempfile.mkdtemp(prefix="layout-")
    trips = taxi.silver(spark, sf01)
    stored = taxi_layout.store_by_date_and_zone(trips, folder)
    assert stored.columns == trips.columns and stored.exceptAll(trips).isEmpty() and trips.exceptAll(stored).isEmpty()
    groups = []
    for file in glob.glob(f"{folder}/*/*.parquet"):
        found = pq.ParquetFile(file).metadata
        column = found.schema.names.index("pickup_zone")
        groups += [found.row_group(i).column(column).statistics for i in range(found.num_row_groups)]
    assert sum(s.has_min_max and s.min <= 132 <= s.max for s in groups) < len(groups) / 3


def test_empty_table(spark, sf01):
    none = taxi.silver(spark, sf01).limit(0)
    assert taxi_layout.file_ranges(taxi_layout.store_by_date_and_zone(none, tempfile.mkdtemp(prefix="layout-"))).count() == 0
