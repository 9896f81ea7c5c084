"""Places in an order, in sessions with Spark's own settings (all rows are made up for the tests)."""

from fibrelift.plans.boxes import box_page
from fibrelift.plans.waves import migration_waves
from fibrelift.sources.schemas import schema_of


def write_table(spark, folder, table, *rows):
    names = schema_of(table).fieldNames()
    spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema_of(table)).write.parquet(f"{folder}/{table}.parquet")


def test_box_page_with_default_settings(default_session, scratch_dir):
    write_table(default_session, scratch_dir, "nap", *[{"id_nap": i, "codigo": f"B{i % 7}"} for i in range(20, 0, -1)])
    page = box_page(default_session, scratch_dir, limit=3, offset=2).orderBy("rank").collect()
    assert [tuple(r) for r in page] == [(3, "B3", 2), (4, "B4", 3), (5, "B5", 4)]


def test_migration_waves_with_default_settings(default_session, scratch_dir):
    tables = {"nap": [{"id_nap": 5, "codigo": "B"}], "nap_salidas": [{"id_nap_salidas": 1, "id_nap": 5}],
              "troncales_nap": [{"id_troncales_nap": 2, "id_nap_salidas": 1, "id_armarios": 9}], "splitter": [],
              "cross_port": [{"id_cross_port": 3, "id_troncales_nap": 2}],
              "reservation_onu": [{"id_reservation_onu": 4, "id_cross_port": 3}, {"id_reservation_onu": 6}]}
    for table, rows in tables.items():
        write_table(default_session, scratch_dir, table, *rows)
    waves = {(r.kind, r.id): (r.wave, r.place) for r in migration_waves(default_session, scratch_dir).collect()}
    assert waves == {("cabinet", 9): (1, 0), ("box", 5): (1, 1), ("terminal", 4): (1, 2), ("terminal", 6): (None, None)}
