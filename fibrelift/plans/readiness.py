"""Per terminal, which migration steps will succeed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibrelift.plans.activations import activation_rows
from fibrelift.plans.fibers import STAGES, mac_outcomes
from fibrelift.plans.network import with_box_codes
from fibrelift.plans.terminals import catalog_models, target_box_names
from fibrelift.sources.inventory import Inventory
from fibrelift.sources.target import ONUS


def readiness(inv: Inventory) -> DataFrame:
    """Box in target, model in catalog, terminal in target with its fibre status, activation ids.

    The fibre status of a target terminal depends only on its name, so it is taken from the per-MAC
    outcome of the fibre match, joined to the names first; every lookup side is reduced to one row per key before its join.
    """
    r = inv["reservation_onu"].select("id_reservation_onu", "mac", "onu_type_name", "id_cross_port")
    names = target_box_names(inv).select(F.col("name").alias("t_box"), F.lit(True).alias("_box"))
    models = catalog_models(inv).select(F.col("model").alias("c_model"), F.lit(True).alias("_model"))
    onus = (inv.target.collection(ONUS).where(F.col("name").isNotNull()).select(F.col("name").alias("o_name"))
            .distinct().withColumn("_onu", F.lit(True)))
    fiber = mac_outcomes(inv).select(F.col("mac").alias("f_mac"), "rank")
    onus = onus.join(fiber, F.col("o_name") == F.col("f_mac"), "left").drop("f_mac")
    act = (activation_rows(inv).where(F.col("olt_id").isNotNull() & F.col("service_package_id").isNotNull())
           .select(F.col("id_reservation_onu").alias("a_id")).distinct().withColumn("_act", F.lit(True)))
    t = (with_box_codes(inv, r)
         .join(names, F.col("box_code") == names["t_box"], "left")
         .join(models, F.col("onu_type_name") == models["c_model"], "left")
         .join(onus, F.col("mac") == onus["o_name"], "left")
         .join(act, F.col("id_reservation_onu") == act["a_id"], "left"))
    rank = F.coalesce(F.col("rank"), F.lit(0))
    status = F.lit(STAGES[0])
    for i, name in enumerate(STAGES[1:], start=1):
        status = F.when(rank == i, F.lit(name)).otherwise(status)
    fiber_status = F.when(F.col("_onu"), status)
    box_in = F.coalesce("_box", F.lit(False))
    model_in = F.coalesce("_model", F.lit(False))
    in_target = F.coalesce("_onu", F.lit(False))
    act_ready = F.coalesce("_act", F.lit(False))
    ready = box_in & model_in & F.coalesce(fiber_status == "OK", F.lit(False)) & act_ready
    return t.select("id_reservation_onu", "box_code", box_in.alias("box_in_target"),
                    model_in.alias("model_in_catalog"), in_target.alias("in_target"),
                    fiber_status.alias("fiber_status"), act_ready.alias("activation_ready"), ready.alias("ready"))


def terminal_migration_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source terminal: will its box, model, fibre link and activation go through?"""
    return readiness(Inventory.parquet(spark, data_dir))
