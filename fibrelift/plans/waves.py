"""Waves of bounded size in which the network can be migrated, one after another.

A box is sent with the splitters of every cabinet that feeds it, and a terminal needs its box. Nearly all boxes
hang together through shared cabinets, so waves can't be independent of each other. Instead, everything is put
in one order in which it comes after all it needs, and that order is cut into waves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibrelift.operators.reshape import ranked
from fibrelift.sources.inventory import Inventory

#: Cabinets, boxes and terminals in a wave.
WAVE_SIZE = 2000

_ORDER = ["home", "lead", "step", "id"]


def divide_into_waves(inv: Inventory, wave_size: int = WAVE_SIZE) -> DataFrame:
    """(kind, id, wave, place): each cabinet, box and terminal with its wave, from 1 on, and its place in the order.

    Boxes follow one another by the cabinet that feeds most of their outlets. Right before a box come the
    cabinets that no earlier box has needed, right after it its terminals. Boxes that share a code are one box
    in the target and stay together. A terminal that leads to no box can't be sent; its wave is NULL.
    """
    nap = inv["nap"].select("id_nap", "codigo")
    leads = nap.groupBy(F.col("codigo").alias("code")).agg(F.min("id_nap").alias("lead"))
    boxes = nap.join(leads, F.col("codigo").eqNullSafe(F.col("code"))).select("id_nap", "lead")
    trunks = inv["troncales_nap"].select("id_troncales_nap", "id_armarios", "id_nap_salidas")
    trunks = trunks.join(inv["nap_salidas"].select("id_nap_salidas", "id_nap"), "id_nap_salidas").join(boxes, "id_nap")
    feeds = trunks.where("id_armarios is not null").groupBy("lead", "id_armarios").agg(F.count(F.lit(1)).alias("outlets"))
    homes = feeds.groupBy("lead").agg(F.min(F.struct(-F.col("outlets"), "id_armarios"))["id_armarios"].alias("home"))
    first = feeds.join(homes, "lead").groupBy("id_armarios").agg(F.min(F.struct("home", "lead")).alias("first"))

    cabinets = inv["troncales_nap"].select("id_armarios").union(inv["splitter"].select("id_armario")).where("id_armarios is not null").distinct()
    cabinets = cabinets.join(first, "id_armarios", "left").select(
        F.lit("cabinet").alias("kind"), F.col("id_armarios").alias("id"), F.coalesce("first.home", "id_armarios").alias("home"), "first.lead")
    patches = inv["cross_port"].select("id_cross_port", "id_troncales_nap").join(trunks.select("id_troncales_nap", "lead"), "id_troncales_nap")
    terminals = inv["reservation_onu"].select("id_reservation_onu", "id_cross_port").join(patches, "id_cross_port", "left")
    sent = boxes.select(F.lit("box").alias("kind"), F.col("id_nap").alias("id"), "lead").unionByName(
        terminals.where("lead is not null").select(F.lit("terminal").alias("kind"), F.col("id_reservation_onu").alias("id"), "lead"))
    step = reduce(lambda other, k: F.when(F.col("kind") == k[0], k[1]).otherwise(other), [("cabinet", 0), ("box", 1)], F.lit(2))
    placed = ranked(cabinets.unionByName(sent.join(homes, "lead", "left")).withColumn("step", step), _ORDER, "place")
    waves = placed.select("kind", "id", (F.floor(F.col("place") / wave_size) + 1).cast("int").alias("wave"), "place")
    stranded = terminals.where("lead is null").select(
        F.lit("terminal").alias("kind"), F.col("id_reservation_onu").alias("id"), F.lit(None).cast("int").alias("wave"), F.lit(None).cast("long").alias("place"))
    return waves.unionByName(stranded)


def migration_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cabinets, boxes and terminals divided into waves; none needs anything from a later wave."""
    return divide_into_waves(Inventory.parquet(spark, data_dir))
