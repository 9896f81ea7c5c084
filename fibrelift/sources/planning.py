"""The planning database as it is, and the flat tables that the migration reads.

There, cities, PPPoE accounts, LAN settings and cabinets are tables of their own. ``flat_tables`` joins them to
the subscribers, terminals and splitters they belong to. Each is unique on its key, so no row is repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fibrelift.sources.schemas import SOURCE_SCHEMAS, schema_of

#: Tables that only the planning database has. The first column is the key.
EXTRA_SCHEMAS: dict[str, str] = {
    "ciudades": "id_ciudad BIGINT, ciudad STRING",
    "reservation_pppoe": "id_usuarios BIGINT, pppoe_enable INT, pppoe_username STRING, pppoe_password STRING",
    "lan_configuration_onu": ("id_reservation_onu BIGINT, lan_local_ip STRING, lan_subnetmask STRING, "
                              "lan_dhcp_start STRING, lan_dhcp_end STRING"),
    "armarios": "id_armario BIGINT, armario_descripcion STRING",
}

#: Which of them each flat table takes its other columns from.
PARTS: dict[str, tuple[str, ...]] = {
    "usuarios": ("ciudades", "reservation_pppoe"),
    "reservation_onu": ("lan_configuration_onu",),
    "splitter": ("armarios",),
}


def raw_schema(name: str) -> StructType:
    """The columns a table has in the planning database."""
    if name in EXTRA_SCHEMAS:
        return StructType.fromDDL(EXTRA_SCHEMAS[name])
    elsewhere = {c for part in PARTS.get(name, ()) for c in raw_schema(part).fieldNames()[1:]}
    return StructType([f for f in schema_of(name).fields if f.name not in elsewhere])


def flat_table(name: str, raw: Callable[[str], DataFrame]) -> DataFrame:
    """One of the migration's source tables, from the tables that ``raw`` reads. Missing links give NULLs."""
    df = raw(name)
    for part in PARTS.get(name, ()):
        extra = raw(part)
        df = df.join(extra, extra.columns[0], "left")
    return df.select(*schema_of(name).fieldNames())


def write_flat_tables(raw: Callable[[str], DataFrame], folder: str, names: tuple[str, ...] = tuple(SOURCE_SCHEMAS)) -> None:
    """Write flat tables as ``<folder>/<name>.parquet``, where ``Inventory.parquet`` finds them."""
    for name in names:
        flat_table(name, raw).write.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def terminal_settings(usuarios: DataFrame, reservation_onu: DataFrame, cabinets: DataFrame) -> DataFrame:
    """Per terminal: city and PPPoE account of its subscriber, its LAN settings and the text of its cabinet.

    ``cabinets`` (id_cross_port, armario) names the cabinet text of a patch.
    """
    owner = usuarios.select(F.col("id_usuarios").alias("owner"), "ciudad", "pppoe_enable", "pppoe_username", "pppoe_password")
    patch = cabinets.where(F.col("id_cross_port") > 0).select(F.col("id_cross_port").alias("patch"), "armario")
    return (reservation_onu.join(owner, F.col("id_usuarios") == F.col("owner"), "left")
            .join(patch, F.col("id_cross_port") == F.col("patch"), "left")
            .select("id_reservation_onu", "ciudad", "pppoe_enable", "pppoe_username", "pppoe_password", "lan_local_ip",
                    "lan_subnetmask", "lan_dhcp_start", "lan_dhcp_end", "armario"))


def patch_cabinets(cross_port: DataFrame, troncales_nap: DataFrame, armarios: DataFrame) -> DataFrame:
    """(id_cross_port, armario) of every patch whose trunk has a cabinet."""
    trunks = troncales_nap.select("id_troncales_nap", "id_armarios").join(
        armarios, F.col("id_armarios") == F.col("id_armario")).select("id_troncales_nap", F.col("armario_descripcion").alias("armario"))
    return cross_port.select("id_cross_port", "id_troncales_nap").join(trunks, "id_troncales_nap").select("id_cross_port", "armario")
