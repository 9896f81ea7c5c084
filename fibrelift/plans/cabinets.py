"""What depends on each street cabinet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibrelift.functions.columns import nonempty_line
from fibrelift.sources.inventory import Inventory


def outage_impact(inv: Inventory) -> DataFrame:
    """Per cabinet: the boxes it feeds, those that nothing else feeds, and the terminals behind it.

    Patches meet their trunk first, so the terminals, by far the largest table, are joined once.
    """
    trunks = inv["troncales_nap"].where(F.col("id_armarios").isNotNull()).select(
        "id_troncales_nap", F.col("id_armarios").alias("id_armario"), "id_nap_salidas")
    outlets = inv["nap_salidas"].select("id_nap_salidas", "id_nap").join(inv["nap"].select("id_nap"), "id_nap")
    feeds = trunks.join(outlets, "id_nap_salidas").select("id_nap", "id_armario").distinct()
    lone = feeds.groupBy("id_nap").agg(F.count(F.lit(1)).alias("cabinets"))
    boxes = feeds.join(lone, "id_nap").groupBy("id_armario").agg(
        F.count(F.lit(1)).alias("boxes"), F.count_if(F.col("cabinets") == 1).alias("dark_boxes"))

    patches = inv["cross_port"].select("id_cross_port", "id_troncales_nap").join(trunks, "id_troncales_nap").select("id_cross_port", "id_armario")
    owners = inv["usuarios"].select(F.col("id_usuarios").alias("owner"))
    terminals = inv["reservation_onu"].select(
        "id_cross_port", "id_usuarios", (nonempty_line("tel_number1") | nonempty_line("tel_number2")).alias("phone"))
    behind = (terminals.join(patches, "id_cross_port").join(owners, F.col("id_usuarios") == F.col("owner"), "left")
              .groupBy("id_armario").agg(F.count(F.lit(1)).alias("terminals"), F.countDistinct("owner").alias("subscribers"),
                                         F.count_if("phone").alias("phone_terminals")))
    all_cabinets = trunks.select("id_armario").distinct()
    counts = ["boxes", "dark_boxes", "terminals", "subscribers", "phone_terminals"]
    return (all_cabinets.join(boxes, "id_armario", "left").join(behind, "id_armario", "left")
            .select("id_armario", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts]))


def cabinet_outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boxes, terminals, subscribers and phone lines that go down with each street cabinet."""
    return outage_impact(Inventory.parquet(spark, data_dir))
