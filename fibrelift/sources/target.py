"""The target system as seen through its response log.

The log (``api_responses``) holds every answer the REST system gave: collection pages fetched with GET,
answers to POSTs, failures. A *snapshot* of a collection is the current version of each of its pages:
per (endpoint, page) the latest GET with status 200 whose body is valid JSON holding the elements (a bare
array, ``{items: [...]}`` or ``{content: [...]}``; an object fetched by id is one element). Elements get
``pos``, their place over the whole collection (pages in order, NULL page first, then array index),
because every "first match" lookup of the migration means "lowest pos".

Only the winning fetch of a page is parsed into elements. Page offsets come from a window over one row
per page, never over the elements, so no task ever holds a whole collection.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROJECTS = "ospmanager/projects"
ONU_TYPES = "ospmanager/onu-types"
OLTS = "ispmanager/olt"
VLANS = "ispmanager/vlan"
SERVICES = "ispmanager/internet-service"
PACKAGES = "ispmanager/servicepackage"
CTOS = "ctos"
ONUS = "onus"

PORT = "struct<id:bigint,name:string>"

# Element schema of each collection, as the migration reads it.
ELEMENT_SCHEMAS: dict[str, str] = {
    PROJECTS: "struct<id:bigint,name:string>",
    ONU_TYPES: "struct<id:bigint,model:string,connectorType:string>",
    OLTS: "struct<id:bigint,ipAddress:string,description:string>",
    VLANS: "struct<id:bigint,vid:int,name:string,serviceType:string>",
    SERVICES: "struct<id:bigint,name:string,vlanId:bigint,bridgeService:struct<enabled:boolean>>",
    PACKAGES: "struct<id:bigint,name:string,internetServiceId:bigint>",
    CTOS: (
        "struct<id:bigint,name:string,latitude:double,longitude:double,"
        f"splitters:array<struct<id:bigint,name:string,ports:array<{PORT}>>>>"
    ),
    ONUS: (
        "struct<id:bigint,name:string,macAddress:string,latitude:double,longitude:double,"
        f"ports:array<{PORT}>,sensors:string,type:bigint>"
    ),
}

# The field each collection is looked up by (its natural key towards the source).
NAME_FIELDS: dict[str, str] = {ONU_TYPES: "model", OLTS: "ipAddress"}

# Collections read in several branches of one job; parsed once per Target.
_LARGE = {"ctos", "onus"}

# Grouping key of a page: whether it is NULL, and its number (0 when NULL). Both are never NULL.
_PAGE_KEYS = ("_null_page", "_page_key")

_ENVELOPE = "struct<items:array<string>,content:array<string>>"
_KEY_FIELDS = "struct<id:bigint,name:string,model:string,ipAddress:string>"


def parses(body: Column) -> Column:
    """True when the text is one complete JSON value (truncated or HTML bodies are not)."""
    return F.coalesce(F.try_parse_json(body).isNotNull(), F.lit(False))


def element_array(body: Column, endpoint: Column) -> Column:
    """The element texts a usable body holds, or NULL when it holds none.

    A bare array, an ``items`` or ``content`` array, or (for an endpoint ending in an id) the object
    itself as a single element. Each element keeps its JSON text in its original key order.
    """
    env = F.from_json(body, _ENVELOPE)
    by_id = F.ltrim(body).startswith("{") & endpoint.rlike("/[0-9]+$")
    return F.coalesce(F.from_json(body, "array<string>"), env["items"], env["content"],
                      F.when(by_id, F.array(F.trim(body))))


def quarantine_reason(status: Column, body: Column) -> Column:
    """Why a logged answer cannot be used, or NULL when it can."""
    return (F.when((status == 0) | body.isNull(), F.lit("NO_ANSWER"))
            .when((status < 200) | (status > 299), F.lit("HTTP_ERROR"))
            .when(~parses(body), F.lit("BAD_JSON")))


def latest_answers(answers: DataFrame, key: str = "request_key") -> DataFrame:
    """The latest answer per key (ties: greater body text), one row per key.

    An aggregation, so a key answered many times is combined map-side before the shuffle.
    """
    best = F.max(F.struct("fetched_at", F.coalesce("body", F.lit("")).alias("b"), "status", "body"))
    return (answers.groupBy(key).agg(best.alias("a"))
            .select(key, F.col("a.fetched_at").alias("fetched_at"), F.col("a.status").alias("status"),
                    F.col("a.body").alias("body")))


class Target:
    """Snapshots of the target's collections, derived from the response log.

    Only the pages of the collections a job uses are parsed. The large nested collections (boxes and
    terminals) are parsed once per ``Target``; when the session names a checkpoint folder they are
    checkpointed there (lineage cut), so a job that reads them in several branches parses each page
    body once and survives the loss of an executor without re-parsing.
    """

    def __init__(self, responses: DataFrame, materialize: bool = True):
        self.responses = responses
        self.materialize = materialize
        self._parsed: dict[str, DataFrame] = {}

    # ---- pages -------------------------------------------------------------------------------

    def usable_fetches(self, endpoint: Column | None = None) -> DataFrame:
        """GET answers with status 200 and a body holding elements."""
        r = self.responses.where((F.col("method") == "GET") & (F.col("status") == 200))
        if endpoint is not None:
            r = r.where(endpoint)
        r = r.where(parses(F.col("body")))
        return r.withColumn("elements", element_array(F.col("body"), F.col("endpoint"))).where(
            F.col("elements").isNotNull())

    def current_pages(self, endpoint: Column | None = None) -> DataFrame:
        """One row per (endpoint, page): the latest usable fetch, ties broken by the greater body.

        Only the body is carried through the aggregation, which keeps usable fetches alone (``max`` skips the
        NULL of an unusable one). The elements, as long as the body again, are taken from the winner afterwards.
        """
        return self._keyed_pages(endpoint).drop("n", *_PAGE_KEYS)

    def _keyed_pages(self, endpoint: Column | None = None) -> DataFrame:
        """``current_pages`` grouped on a non-NULL page key (is the page NULL, page or 0).

        Joining later on the same plain key columns lets Spark reuse the aggregation's partitioning, so
        the element rows of a page are never shuffled again (a NULL-safe join on ``page`` would hash a
        derived key and move every element).
        """
        r = self.responses.where((F.col("method") == "GET") & (F.col("status") == 200))
        if endpoint is not None:
            r = r.where(endpoint)
        r = r.select("endpoint", F.col("page").isNull().alias("_null_page"),
                     F.coalesce(F.col("page"), F.lit(0).cast("bigint")).alias("_page_key"), "fetched_at", "body",
                     F.size(element_array(F.col("body"), F.col("endpoint"))).alias("n"),
                     parses(F.col("body")).alias("valid"))
        usable = F.when(F.col("valid") & (F.col("n") >= 0), F.struct("fetched_at", "body", "n"))
        return (r.groupBy("endpoint", *_PAGE_KEYS).agg(F.max(usable).alias("w"))
                .where(F.col("w").isNotNull())
                .select("endpoint", *_PAGE_KEYS,
                        F.when(~F.col("_null_page"), F.col("_page_key")).alias("page"),
                        F.col("w.fetched_at").alias("fetched_at"), F.col("w.n").alias("n"),
                        element_array(F.col("w.body"), F.col("endpoint")).alias("elements")))

    @cached_property
    def snapshot(self) -> DataFrame:
        """Every element of every collection, parsed once (and checkpointed when the cluster allows)."""
        return self._materialized(self.parse_elements())

    def _materialized(self, e: DataFrame) -> DataFrame:
        if self.materialize and e.sparkSession.sparkContext.getCheckpointDir():
            return e.checkpoint(eager=True)
        return e

    def elements(self, endpoint: Column | None = None) -> DataFrame:
        """Every element of the current pages: endpoint, pos, page, idx, id, name, element.

        With an endpoint predicate only the matching pages are parsed.
        """
        return self.snapshot if endpoint is None else self.parse_elements(endpoint)

    def parse_elements(self, endpoint: Column | None = None) -> DataFrame:
        """Parse the current pages into element rows (the plan behind ``snapshot``)."""
        pages = self._keyed_pages(endpoint)
        counts = pages.select("endpoint", *_PAGE_KEYS, "n")
        # NULL page first, then pages in ascending order.
        order = (Window.partitionBy("endpoint").orderBy(F.col("_null_page").desc(), F.col("_page_key"))
                 .rowsBetween(Window.unboundedPreceding, -1))
        offsets = counts.select(F.col("endpoint").alias("o_endpoint"), F.col("_null_page").alias("o_null_page"),
                                F.col("_page_key").alias("o_page_key"),
                                F.coalesce(F.sum("n").over(order), F.lit(0)).alias("offset"))
        exploded = pages.select("endpoint", *_PAGE_KEYS, "page", F.posexplode("elements").alias("idx", "element"))
        keys = F.from_json("element", _KEY_FIELDS)
        name = (F.when(F.col("endpoint") == ONU_TYPES, keys["model"])
                .when(F.col("endpoint") == OLTS, keys["ipAddress"])
                .otherwise(keys["name"]))
        on = ((F.col("endpoint") == F.col("o_endpoint")) & (F.col("_null_page") == F.col("o_null_page"))
              & (F.col("_page_key") == F.col("o_page_key")))
        return (exploded.join(offsets, on)
                .select("endpoint", (F.col("offset") + F.col("idx")).alias("pos"), "page",
                        F.col("idx").cast("int").alias("idx"), keys["id"].alias("id"), name.alias("name"),
                        "element"))

    # ---- project and typed collections -------------------------------------------------------

    @cached_property
    def first_project(self) -> DataFrame:
        """At most one row: the id of the first project (first page, NULL page first, then index).

        The first element needs no global positions, so this reads the projects pages alone.
        """
        pages = self.current_pages(F.col("endpoint") == PROJECTS)
        e = pages.select("page", F.posexplode("elements").alias("idx", "element"))
        e = e.select("page", "idx", F.from_json("element", _KEY_FIELDS)["id"].alias("id"))
        order = F.struct(F.col("page").isNotNull(), F.col("page"), F.col("idx"))
        return e.where(F.col("id").isNotNull()).agg(F.min_by("id", order).alias("project_id")).where(
            F.col("project_id").isNotNull())

    @cached_property
    def project_id_value(self) -> int | None:
        """The first project's id, looked up once (a single value, fetched to the driver)."""
        row = self.first_project.first()
        return None if row is None else int(row["project_id"])

    def project_id(self) -> Column:
        """The first project's id as a literal (NULL when the target has no project).

        As a literal it folds into every gate and lets endpoint filters reach the Parquet scan.
        """
        return F.lit(self.project_id_value).cast("bigint")

    def project_endpoint(self, suffix: str) -> Column:
        pid = self.project_id_value
        return F.lit(None).cast("string") if pid is None else F.lit(f"{PROJECTS}/{pid}/{suffix}")

    def endpoint_of(self, collection: str) -> Column:
        if collection in (CTOS, ONUS):
            return self.project_endpoint(collection)
        return F.lit(collection)

    def collection(self, collection: str) -> DataFrame:
        """Typed elements of one collection: pos, the declared fields, and ``element`` (raw JSON text)."""
        e = self._collection_elements(collection)
        parsed = F.from_json("element", ELEMENT_SCHEMAS[collection])
        fields = _field_names(ELEMENT_SCHEMAS[collection])
        return e.select("pos", *[parsed[f].alias(f) for f in fields], "element")

    def _collection_elements(self, collection: str) -> DataFrame:
        """Element rows of one collection. The large nested ones (boxes, terminals) are parsed once per
        ``Target`` and checkpointed, because jobs read them in several branches."""
        if collection in _LARGE:
            if collection not in self._parsed:
                self._parsed[collection] = self._materialized(
                    self.parse_elements(F.col("endpoint") == self.endpoint_of(collection)))
            return self._parsed[collection]
        return self.parse_elements(F.col("endpoint") == self.endpoint_of(collection))

    def first_by(self, collection: str, key: str, value_cols: list[str]) -> DataFrame:
        """Per non-NULL key value, the fields of its first element (lowest pos) and how many share it."""
        c = self.collection(collection).where(F.col(key).isNotNull())
        first = F.min_by(F.struct(*value_cols, "pos"), "pos")
        return (c.groupBy(key).agg(first.alias("f"), F.count(F.lit(1)).alias("copies"))
                .select(key, *[F.col("f." + v).alias(v) for v in value_cols], F.col("f.pos").alias("first_pos"),
                        "copies"))


def _field_names(struct_ddl: str) -> list[str]:
    """Top-level field names of a ``struct<...>`` type string."""
    from pyspark.sql.types import StructType

    return StructType.fromDDL(struct_ddl[len("struct<"):-1]).fieldNames()
