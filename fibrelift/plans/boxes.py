"""Access boxes (CTOs): deduplication, splitters, generated ports, payloads, resume and reconciliation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibrelift.functions.columns import (code_normal_form, generate_ports, iso_created_date, lenient_number,
                                         near_form, port_count, splitter_balancing, splitter_type, trailing_number)
from fibrelift.operators.compare import compare_keys, near_flag, similar_texts
from fibrelift.operators.lookup import first_per_key
from fibrelift.operators.payload import empty_array, json_body, null
from fibrelift.operators.reshape import ordered_page
from fibrelift.operators.sinks import checkpointed
from fibrelift.sources.inventory import Inventory
from fibrelift.sources.target import CTOS

# Site constants of a box payload: the target's box type for a pole-mounted access box.
CTO_TYPE = 193


def deduped_boxes(inv: Inventory) -> DataFrame:
    """One row per distinct box code (NULL codes form one group), from the row with the lowest id_nap."""
    nap = inv["nap"]
    return first_per_key(nap, ["codigo"], ["id_nap"], ["id_nap", "latitude", "longitude", "comentario"],
                         count_as="copies").select(
        "codigo", "id_nap", F.col("latitude").alias("latitude_text"),
        F.col("longitude").alias("longitude_text"), "comentario", "copies")


def dedupe_box_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One box per code, keeping the lowest id, as the box import does before building payloads."""
    return deduped_boxes(Inventory.parquet(spark, data_dir))


def box_page(spark: SparkSession, data_dir: str, limit: int = 100, offset: int = 0) -> DataFrame:
    """One ordered page of deduplicated boxes (the unit the interactive box import works in)."""
    boxes = deduped_boxes(Inventory.parquet(spark, data_dir)).select("id_nap", "codigo")
    return ordered_page(boxes, ["id_nap"], limit, offset).select("id_nap", "codigo", "rank")


def splitters_by_box(inv: Inventory) -> DataFrame:
    """Every splitter in any cabinet feeding an outlet of a box, once per (box, splitter).

    The many-to-many path box -> outlets -> trunks -> cabinets is reduced to distinct (box, cabinet)
    pairs before the splitters are joined, so a cabinet reached through many trunks does not multiply
    the splitter rows.
    """
    nap = inv["nap"].select(F.col("id_nap").alias("nap_id"))
    ns = inv["nap_salidas"].select("id_nap_salidas", "id_nap")
    tr = inv["troncales_nap"].where(F.col("id_armarios").isNotNull()).select(
        F.col("id_nap_salidas").alias("tr_outlet"), "id_armarios")
    cabinets = (tr.join(ns, tr["tr_outlet"] == ns["id_nap_salidas"])
                .join(nap, F.col("id_nap") == nap["nap_id"]).select("id_nap", "id_armarios").distinct())
    sp = inv["splitter"].select("id_splitter", "id_armario", F.col("codigo").alias("splitter_code"), "salidas")
    return (cabinets.join(sp, cabinets["id_armarios"] == sp["id_armario"])
            .select("id_nap", "id_splitter", "id_armario", "splitter_code", "salidas"))


def box_splitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each box, every splitter in any cabinet that feeds one of its outlets, once each."""
    return splitters_by_box(Inventory.parquet(spark, data_dir))


def box_port_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The generated ports of every box payload, one row per port."""
    inv = Inventory.parquet(spark, data_dir)
    boxes = deduped_boxes(inv).select("id_nap")
    sp = splitters_by_box(inv).join(boxes, "id_nap", "left_semi")
    return sp.select("id_nap", "id_splitter", splitter_type("salidas").alias("splitter_type"),
                     splitter_balancing("salidas").alias("balancing"),
                     F.explode(generate_ports("salidas")).alias("p")).select(
        "id_nap", "id_splitter", F.col("p.port_index").cast("int").alias("port_index"),
        F.col("p.name").alias("port_name"), F.col("p.type").alias("port_type"), "splitter_type", "balancing")


def _port_payload(i):
    """The payload of generated port ``i`` of a splitter: 0 is the input, 1..n the outputs."""
    return F.struct(F.lit(False).alias("connector"), F.lit(False).alias("fusion"), null("bigint").alias("id"),
                    F.when(i == 0, F.lit("input 0")).otherwise(F.concat(F.lit("output "), i.cast("string")))
                    .alias("name"),
                    null().alias("portConnected"), null().alias("reservationCode"), F.lit("AVAILABLE").alias("status"),
                    F.when(i == 0, F.lit("INPUT")).otherwise(F.lit("OUTPUT")).alias("type"),
                    null().alias("networkComponent"))


def _splitter_payload(s):
    n = s["salidas"]
    outputs = F.coalesce(F.greatest(n, F.lit(0)), F.lit(0))
    return F.struct(
        null("bigint").alias("id"), F.lit("").alias("address"), splitter_balancing(n).alias("balancing"),
        F.lit(1).alias("connectorType"), F.lit(True).alias("connectorized"), s["splitter_code"].alias("name"),
        F.lit(0).alias("latitude"), F.lit(0).alias("longitude"), F.lit("ACCESS").alias("level"),
        F.lit("MANUAL").alias("origin"), splitter_type(n).alias("type"), s["splitter_code"].alias("visibleName"),
        F.transform(F.sequence(F.lit(0), outputs), _port_payload).alias("ports"))


def cto_payloads(inv: Inventory, run_ts: datetime | None = None) -> DataFrame:
    """One box payload per distinct code, nesting its splitters (by id) and their generated ports.

    Only the small (id, code, outlet count) of each splitter is gathered per box, sorted by id, with
    the counts computed in the same aggregation; the ports are generated once, while the payload is
    serialised.
    """
    boxes = deduped_boxes(inv)
    splitters = splitters_by_box(inv).join(boxes.select("id_nap"), "id_nap", "left_semi")
    per_box = (splitters.groupBy(F.col("id_nap").alias("s_nap"))
               .agg(F.sort_array(F.collect_list(F.struct("id_splitter", "splitter_code", "salidas"))).alias("sp"),
                    F.count(F.lit(1)).alias("n_splitters"), F.sum(port_count("salidas")).alias("n_ports")))
    t = boxes.join(per_box, boxes["id_nap"] == per_box["s_nap"], "left")
    sp = F.coalesce(F.col("sp"), F.array().cast(per_box.schema["sp"].dataType))
    lat = lenient_number("latitude_text")
    lon = lenient_number("longitude_text")
    body = F.struct(
        null("bigint").alias("id"), F.lit("").alias("address"), null().alias("connectorType"),
        F.lit(iso_created_date(run_ts)).alias("createdDate"), null().alias("lastModifiedDate"),
        F.lit("AIR_POLE").alias("installation"), lat.alias("latitude"), lon.alias("longitude"),
        F.col("codigo").alias("name"), F.col("comentario").alias("note"), F.lit("PENDING").alias("operationalStatus"),
        F.lit("MANUAL").alias("origin"), F.lit("").alias("referencePoint"), F.lit("ACTIVE").alias("status"),
        F.lit(CTO_TYPE).alias("type"), empty_array().alias("sensors"),
        F.transform(sp, _splitter_payload).alias("splitters"))
    gate = inv.target.project_id().isNotNull()
    return t.where(gate).select(
        "id_nap", F.col("codigo").alias("name"), lat.alias("latitude"), lon.alias("longitude"),
        F.col("comentario").alias("note"), F.coalesce("n_splitters", F.lit(0)).cast("int").alias("splitter_count"),
        F.coalesce("n_ports", F.lit(0)).cast("int").alias("port_count"), json_body(body).alias("body"))


def build_ctos(spark: SparkSession, data_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """One box (CTO) payload per distinct source box code, for ospmanager/projects/{project}/ctos."""
    return cto_payloads(Inventory.parquet(spark, data_dir), run_ts)


def acknowledged_box_codes(inv: Inventory) -> DataFrame:
    """Box codes the target accepted (a 2xx answer to their POST)."""
    t = inv.target
    r = inv["api_responses"]
    return (r.where((F.col("method") == "POST") & (F.col("status") >= 200) & (F.col("status") <= 299)
                    & (F.col("endpoint") == t.endpoint_of(CTOS)) & F.col("request_key").isNotNull())
            .select(F.col("request_key").alias("acked_code")))


def pending_ctos(inv: Inventory, run_ts: datetime | None = None) -> DataFrame:
    """Box payloads not yet acknowledged by the target: what a resumed import still has to send."""
    acked = acknowledged_box_codes(inv)
    built = cto_payloads(inv, run_ts)
    return built.join(acked, built["name"] == acked["acked_code"], "left_anti")


def resume_cto_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """The box payloads still to send after an import stopped half way."""
    return pending_ctos(Inventory.parquet(spark, data_dir)).select("id_nap", "name")


def duplicate_box_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box codes that collide once case and edge spaces are ignored."""
    nap = Inventory.parquet(spark, data_dir)["nap"].where(F.col("codigo").isNotNull())
    return (nap.groupBy(code_normal_form("codigo").alias("norm_code"))
            .agg(F.count(F.lit(1)).alias("boxes"), F.countDistinct("codigo").alias("spellings"),
                 F.min("id_nap").alias("first_id_nap"))
            .where(F.col("boxes") >= 2))


def box_outlet_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box outlets whose numbers are missing, invalid or repeated within the box."""
    ns = Inventory.parquet(spark, data_dir)["nap_salidas"]
    g = ns.groupBy("id_nap", "salida").agg(F.count(F.lit(1)).alias("outlet_rows"),
                                            F.min("id_nap_salidas").alias("first_outlet"))
    issue = (F.when(F.col("salida").isNull(), F.lit("MISSING")).when(F.col("salida") < 1, F.lit("INVALID"))
             .when(F.col("outlet_rows") >= 2, F.lit("REPEATED")))
    return g.withColumn("issue", issue).where(F.col("issue").isNotNull()).select(
        "id_nap", "salida", "issue", "outlet_rows", "first_outlet")


def target_ports(inv: Inventory) -> DataFrame:
    """The target's boxes flattened to one row per splitter port, in array order."""
    ctos = inv.target.collection(CTOS)
    s = ctos.select(F.col("pos").alias("cto_pos"), F.col("id").alias("cto_id"), F.col("name").alias("cto_name"),
                    F.posexplode("splitters").alias("splitter_index", "s"))
    p = s.select("cto_pos", "cto_id", "cto_name", "splitter_index", F.col("s.id").alias("splitter_id"),
                 F.col("s.name").alias("splitter_name"), F.posexplode("s.ports").alias("port_index", "p"))
    return p.select("cto_pos", F.col("splitter_index").cast("int").alias("splitter_index"),
                    F.col("port_index").cast("int").alias("port_index"), "cto_id", "cto_name", "splitter_id",
                    "splitter_name", F.col("p.id").alias("port_id"), F.col("p.name").alias("port_name"),
                    trailing_number(F.col("p.name")).alias("port_number"))


def target_cto_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The target's boxes flattened to one row per box splitter port."""
    return target_ports(Inventory.parquet(spark, data_dir))


def _compared_boxes(inv: Inventory) -> DataFrame:
    """Source box codes beside target box names, with the coordinates of both sides."""
    src = (deduped_boxes(inv).where(F.col("codigo").isNotNull())
           .select(F.col("codigo").alias("name"), "id_nap", lenient_number("latitude_text").alias("s_lat"),
                   lenient_number("longitude_text").alias("s_lon")))
    tgt = inv.target.first_by(CTOS, "name", ["id", "latitude", "longitude"]).select(
        "name", F.col("id").alias("cto_id"), F.col("copies").alias("target_copies"),
        F.col("latitude").alias("t_lat"), F.col("longitude").alias("t_lon"))
    return compare_keys(src, tgt, "name")


def box_comparison(inv: Inventory) -> DataFrame:
    """Source box codes against target box names: presence, near misses, copies and coordinate drift."""
    c = near_flag(_compared_boxes(inv), "name", near_form(F.col("name")), out="near_name")
    both = F.col("status") == "BOTH"
    return c.select("name", "status", "id_nap", "cto_id",
                    F.coalesce("target_copies", F.lit(0)).cast("bigint").alias("target_copies"), "near_name",
                    F.when(both, F.col("t_lat") - F.col("s_lat")).alias("lat_diff"),
                    F.when(both, F.col("t_lon") - F.col("s_lon")).alias("lon_diff"))


def reconcile_ctos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source box codes against the target's boxes."""
    return box_comparison(Inventory.parquet(spark, data_dir))


def mistyped_boxes(inv: Inventory, max_edits: int = 1) -> DataFrame:
    """Pairs of a box known only to the target and one known only to the source whose codes differ by typing errors.

    Codes are compared by their letters and digits, upper-cased. ``edits`` counts characters to insert, delete or replace.
    """
    c = checkpointed(_compared_boxes(inv).where("status != 'BOTH'").withColumn("form", F.upper(F.regexp_replace("name", r"[^\p{L}\p{Nd}]", ""))))
    source, target = (c.where((F.col("status") == status) & (F.col("form") != "")) for status in ("SOURCE_ONLY", "TARGET_ONLY"))
    forms = similar_texts(source.select("form"), target.select("form"), "form", max_edits)
    s = source.select(F.col("form").alias("left"), F.col("name").alias("source_name"), "id_nap", "s_lat", "s_lon")
    t = target.select(F.col("form").alias("right"), F.col("name").alias("target_name"), "cto_id", "t_lat", "t_lon")
    return forms.join(s, "left").join(t, "right").select(
        "target_name", "source_name", "edits", "cto_id", "id_nap", (F.col("t_lat") - F.col("s_lat")).alias("lat_diff"),
        (F.col("t_lon") - F.col("s_lon")).alias("lon_diff"))


def match_mistyped_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boxes that only one side knows, paired where one typing error explains it."""
    return mistyped_boxes(Inventory.parquet(spark, data_dir))


def box_splitter_comparison(inv: Inventory) -> DataFrame:
    """For boxes on both sides, the splitter names each side has, with counts."""
    boxes = box_comparison(inv).where(F.col("status") == "BOTH").select(
        F.col("name").alias("box_name"), "id_nap", F.col("cto_id").alias("_cto_id"))
    src = (splitters_by_box(inv).where(F.col("splitter_code").isNotNull())
           .join(boxes.select("box_name", "id_nap"), "id_nap")
           .groupBy("box_name", F.col("splitter_code").alias("splitter_name"))
           .agg(F.count(F.lit(1)).alias("source_splitters")))
    ctos = inv.target.collection(CTOS).where(F.col("name").isNotNull())
    first_cto = first_per_key(ctos, ["name"], ["pos"], ["pos"]).select(F.col("name").alias("box_name"),
                                                                         F.col("pos").alias("cto_pos"))
    t_split = (ctos.join(first_cto, ctos["pos"] == first_cto["cto_pos"])
               .join(boxes.select("box_name"), "box_name", "left_semi")
               .select("box_name", F.posexplode("splitters").alias("idx", "s"))
               .where(F.col("s.name").isNotNull())
               .select("box_name", F.col("s.name").alias("splitter_name"), "idx",
                       F.size(F.coalesce(F.col("s.ports"), F.array())).alias("ports")))
    tgt = (t_split.groupBy("box_name", "splitter_name")
           .agg(F.count(F.lit(1)).alias("target_splitters"), F.min_by("ports", "idx").alias("target_ports")))
    s = src.withColumn("_in_s", F.lit(True))
    t = tgt.withColumn("_in_t", F.lit(True)).withColumnRenamed("box_name", "t_box").withColumnRenamed(
        "splitter_name", "t_split")
    j = s.join(t, (s["box_name"] == t["t_box"]) & (s["splitter_name"] == t["t_split"]), "full_outer")
    status = (F.when(F.col("_in_s") & F.col("_in_t"), F.lit("BOTH")).when(F.col("_in_s"), F.lit("SOURCE_ONLY"))
              .otherwise(F.lit("TARGET_ONLY")))
    return j.select(F.coalesce("box_name", "t_box").alias("box_name"),
                    F.coalesce("splitter_name", "t_split").alias("splitter_name"), status.alias("status"),
                    F.coalesce("source_splitters", F.lit(0)).cast("bigint").alias("source_splitters"),
                    F.coalesce("target_splitters", F.lit(0)).cast("bigint").alias("target_splitters"),
                    F.col("target_ports").cast("bigint").alias("target_ports"))


def reconcile_cto_splitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """For boxes present on both sides, the splitters each side says the box has."""
    return box_splitter_comparison(Inventory.parquet(spark, data_dir))
