"""Subscriber terminals (ONUs): import payloads, rejects, catalog matching, MAC checks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibrelift.functions.columns import (PLACEHOLDER_MAC, iso_created_date, lenient_number, mac_normal_form)
from fibrelift.operators.compare import compare_keys, near_flag
from fibrelift.operators.lookup import first_per_key
from fibrelift.operators.payload import json_body, null
from fibrelift.operators.reshape import filter_keys, split_list
from fibrelift.plans.network import with_box_codes
from fibrelift.sources.inventory import Inventory
from fibrelift.sources.target import CTOS, ONU_TYPES, ONUS


def catalog_models(inv: Inventory) -> DataFrame:
    """Per model name of the target's terminal catalog: the first entry's id and connector, and copies."""
    return inv.target.first_by(ONU_TYPES, "model", ["id", "connectorType"]).select(
        "model", F.col("id").alias("type_id"), F.col("connectorType").alias("connector_type"),
        F.col("copies").alias("entries"))


def target_box_names(inv: Inventory) -> DataFrame:
    """Distinct box names present in the target's box collection."""
    return inv.target.collection(CTOS).where(F.col("name").isNotNull()).select("name").distinct()


def onu_payloads(inv: Inventory, run_ts: datetime | None = None) -> DataFrame:
    """Terminal payloads for every terminal whose box is in the target and whose model is catalogued.

    One row per (target box element, terminal) pair with equal box name: a name repeated in the
    target repeats the terminal, as importing box by box does.
    """
    r = inv["reservation_onu"].select("id_reservation_onu", "id_usuarios", "onu_type_name", "mac", "latitude",
                                      "longitude", "id_cross_port")
    u = inv["usuarios"].select(F.col("id_usuarios").alias("u_id"), F.col("direccion").alias("address"))
    catalog = catalog_models(inv).select(F.col("model").alias("c_model"), "type_id")
    ctos = inv.target.collection(CTOS).where(F.col("name").isNotNull()).select(
        F.col("pos").alias("cto_pos"), F.col("name").alias("cto_name"))
    t = (with_box_codes(inv, r).where(F.col("box_code").isNotNull())
         .join(catalog, F.col("onu_type_name") == catalog["c_model"])
         .join(ctos, F.col("box_code") == ctos["cto_name"])
         .join(u, F.col("id_usuarios") == u["u_id"], "left"))
    lat = lenient_number("latitude")
    lon = lenient_number("longitude")
    body = F.struct(
        null("bigint").alias("id"), F.col("mac").alias("name"), lat.alias("latitude"), lon.alias("longitude"),
        F.col("address").alias("address"), null().alias("connectorType"),
        F.lit(iso_created_date(run_ts)).alias("createdDate"), null().alias("lastModifiedDate"),
        F.col("type_id").alias("type"), F.lit("").alias("gponSerialNumber"), F.col("mac").alias("macAddress"),
        F.lit("UNMANAGED").alias("managementState"), F.lit("ACTIVE").alias("administrativeState"),
        F.lit("ACTIVE").alias("operationalState"), F.lit("").alias("description"), F.lit("").alias("note"),
        F.lit("").alias("referencePoint"), F.lit("").alias("contractId"), F.lit(True).alias("georeferenced"))
    return t.where(inv.target.project_id().isNotNull()).select(
        "cto_pos", "id_reservation_onu", "cto_name", F.col("mac").alias("name"), F.col("mac").alias("mac_address"),
        "address", lat.alias("latitude"), lon.alias("longitude"), F.col("type_id").alias("type"),
        json_body(body).alias("body"))


def build_onus(spark: SparkSession, data_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Terminal payloads for ospmanager/projects/{project}/onus."""
    return onu_payloads(Inventory.parquet(spark, data_dir), run_ts)


def onu_rejects(inv: Inventory) -> DataFrame:
    """Every terminal the terminal import does not send, with the first reason it fails."""
    r = inv["reservation_onu"].select("id_reservation_onu", "mac", F.col("onu_type_name").alias("model"),
                                      "id_cross_port")
    names = target_box_names(inv).select(F.col("name").alias("t_name"), F.lit(True).alias("box_in_target"))
    models = catalog_models(inv).select(F.col("model").alias("c_model"), F.lit(True).alias("model_known"))
    t = (with_box_codes(inv, r)
         .join(names, F.col("box_code") == names["t_name"], "left")
         .join(models, F.col("model") == models["c_model"], "left"))
    reason = (F.when(F.col("box_code").isNull(), F.lit("NO_BOX"))
              .when(F.col("box_in_target").isNull(), F.lit("BOX_NOT_IN_TARGET"))
              .when(F.col("model_known").isNull(), F.lit("UNKNOWN_MODEL")))
    return t.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "id_reservation_onu", "mac", "box_code", "model", "reason")


def onu_import_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source terminals the terminal import does not send, with the first reason."""
    return onu_rejects(Inventory.parquet(spark, data_dir))


def onu_type_catalog_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which catalog entry each terminal model maps to, and how many terminals carry the model."""
    inv = Inventory.parquet(spark, data_dir)
    models = (inv["reservation_onu"].where(F.col("onu_type_name").isNotNull())
              .groupBy(F.col("onu_type_name").alias("model")).agg(F.count(F.lit(1)).alias("terminals")))
    cat = catalog_models(inv).withColumnRenamed("model", "c_model")
    return (models.join(cat, models["model"] == cat["c_model"], "left")
            .select("model", "terminals", "type_id", "connector_type",
                    F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries")))


def duplicate_macs(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAC addresses shared by several terminals in any spelling, placeholder included.

    The count is an aggregation, so the placeholder MAC held by a large share of all terminals is
    combined map-side and never collected into one task.
    """
    r = Inventory.parquet(spark, data_dir)["reservation_onu"].where(F.col("mac").isNotNull())
    return (r.groupBy(mac_normal_form("mac").alias("norm_mac"))
            .agg(F.count(F.lit(1)).alias("terminals"), F.countDistinct("mac").alias("spellings"),
                 F.min("id_reservation_onu").alias("first_terminal"))
            .where(F.col("terminals") >= 2)
            .withColumn("placeholder", F.col("norm_mac") == PLACEHOLDER_MAC))


def mac_comparison(inv: Inventory) -> DataFrame:
    """Source terminal MACs against target terminal names, with format-only near matches."""
    src = (inv["reservation_onu"].where(F.col("mac").isNotNull()).groupBy("mac")
           .agg(F.count(F.lit(1)).alias("source_terminals")))
    tgt = (inv.target.collection(ONUS).where(F.col("name").isNotNull()).groupBy(F.col("name").alias("mac"))
           .agg(F.count(F.lit(1)).alias("target_records")))
    c = near_flag(compare_keys(src, tgt, "mac"), "mac", mac_normal_form(F.col("mac")), out="near_match")
    return c.select("mac", "status", F.coalesce("source_terminals", F.lit(0)).alias("source_terminals"),
                    F.coalesce("target_records", F.lit(0)).alias("target_records"), "near_match",
                    (mac_normal_form("mac") == PLACEHOLDER_MAC).alias("placeholder"))


def reconcile_onus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source terminal MACs against terminal names in the target."""
    return mac_comparison(Inventory.parquet(spark, data_dir))


def terminals_in_list(inv: Inventory, items: DataFrame, item_col: str = "item") -> DataFrame:
    """Terminals whose MAC equals one of ``items`` exactly; an item listed twice selects once."""
    r = inv["reservation_onu"].select("id_reservation_onu", "mac")
    return filter_keys(r, "mac", items.select(F.col(item_col).alias("item")))


def terminals_by_mac_list(spark: SparkSession, data_dir: str, macs: str) -> DataFrame:
    """Terminals whose MAC is in an operator's comma-separated list (exact, untrimmed pieces).

    The list is split by Spark into a distributed table and semi-joined, so a million items cost what
    a join costs; an empty list selects nothing.
    """
    return terminals_in_list(Inventory.parquet(spark, data_dir), split_list(spark, macs))


def profile_models(inv: Inventory) -> DataFrame:
    """Per profile id: its name (smallest if its rows differ) and model (smallest non-NULL type name)."""
    return inv["onu_profile"].groupBy("id_onu_profile").agg(F.min("name").alias("profile_name"),
                                                              F.min("type_name").alias("profile_model"))


def profile_model_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terminals whose own model differs from the model of their service profile (NULL-safe)."""
    inv = Inventory.parquet(spark, data_dir)
    r = inv["reservation_onu"].select("id_reservation_onu", "id_onu_profile", F.col("onu_type_name").alias("own_model"))
    p = profile_models(inv)
    t = r.join(p, r["id_onu_profile"] == p["id_onu_profile"], "left")
    return t.where(~F.col("own_model").eqNullSafe(F.col("profile_model"))).select(
        "id_reservation_onu", "own_model", "profile_model")


def shared_cross_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patches claimed by more than one terminal."""
    inv = Inventory.parquet(spark, data_dir)
    r = inv["reservation_onu"].where(F.col("id_cross_port") > 0)
    g = (r.groupBy("id_cross_port").agg(F.count(F.lit(1)).alias("terminals"),
                                         F.min("id_reservation_onu").alias("first_terminal"),
                                         F.max("id_reservation_onu").alias("last_terminal"))
         .where(F.col("terminals") >= 2))
    known = inv["cross_port"].select(F.col("id_cross_port").alias("k_id"), F.lit(True).alias("k"))
    return (g.join(known, g["id_cross_port"] == known["k_id"], "left")
            .select("id_cross_port", "terminals", "first_terminal", "last_terminal",
                    F.coalesce("k", F.lit(False)).alias("known")))


def splitter_overpatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patches on a splitter outlet the splitter, by its outlet count, does not have."""
    inv = Inventory.parquet(spark, data_dir)
    cp = inv["cross_port"].select("id_cross_port", "id_splitter", "salida")
    sp = inv["splitter"].select(F.col("id_splitter").alias("s_id"), "salidas")
    t = cp.join(sp, cp["id_splitter"] == sp["s_id"])
    bad = (F.col("salida").isNull() | (F.col("salida") < 1) | F.col("salidas").isNull() | (F.col("salidas") < 1)
           | (F.col("salida") > F.col("salidas")))
    return t.where(bad).select("id_cross_port", "id_splitter", "salida", "salidas")
