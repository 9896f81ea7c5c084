"""Declared schemas of the source tables and of the response log.

Every table is read with its schema instead of an inferred one, so a column that changes type in a
dump fails the read rather than silently changing the meaning of a join key.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

SOURCE_SCHEMAS: dict[str, str] = {
    "olt": (
        "id_olt BIGINT, name STRING, ip STRING, username STRING, password STRING, enable_password STRING, "
        "comunidad_read STRING, comunidad_write STRING, latitude STRING, longitude STRING"
    ),
    "onu_profile": (
        "id_onu_profile BIGINT, name STRING, id_onu_profile_type BIGINT, type_name STRING, host STRING, "
        "vlan INT, bw_down INT, bw_up INT"
    ),
    "vlan": "id_lan2lan BIGINT, nombre STRING, vlan INT, id_olt BIGINT",
    "nap": "id_nap BIGINT, codigo STRING, latitude STRING, longitude STRING, comentario STRING",
    "nap_salidas": "id_nap_salidas BIGINT, id_nap BIGINT, salida INT",
    "troncales_nap": "id_troncales_nap BIGINT, id_armarios BIGINT, id_nap_salidas BIGINT, codigo STRING",
    "splitter": (
        "id_splitter BIGINT, id_armario BIGINT, armario_descripcion STRING, codigo STRING, salidas INT, "
        "codigo_troncal_nap STRING"
    ),
    "cross_port": (
        "id_cross_port BIGINT, id_splitter_salidas BIGINT, id_splitter BIGINT, salida INT, id_troncales_nap BIGINT"
    ),
    "usuarios": (
        "id_usuarios BIGINT, nombre STRING, apellido STRING, n_cliente STRING, email STRING, direccion STRING, "
        "telefono STRING, id_ciudad BIGINT, ciudad STRING, pppoe_enable INT, pppoe_username STRING, "
        "pppoe_password STRING"
    ),
    "reservation_onu": (
        "id_reservation_onu BIGINT, id_usuarios BIGINT, id_onu_type BIGINT, onu_type_name STRING, "
        "id_onu_profile BIGINT, id_olt BIGINT, id_cross_port BIGINT, mac STRING, latitude STRING, "
        "longitude STRING, cardPon INT, portPon INT, wifi_ssid STRING, wifi_password STRING, "
        "tel_number1 STRING, tel_number2 STRING, tel_pwd1 STRING, tel_pwd2 STRING, lan_local_ip STRING, "
        "lan_subnetmask STRING, lan_dhcp_start STRING, lan_dhcp_end STRING, dmz_ipaddr STRING"
    ),
    "forwarding_configuration": (
        "id_reservation_onu BIGINT, target_ip STRING, target_netmask STRING, external_port_from INT, "
        "external_port_to INT, internal_port_from INT, internal_port_to INT, protocol STRING"
    ),
    "api_responses": (
        "fetched_at TIMESTAMP, method STRING, endpoint STRING, page BIGINT, request_key STRING, status INT, "
        "body STRING"
    ),
    # More answers to POSTs of an earlier run, and recordings that a rehearsal answers from.
    "post_log": (
        "fetched_at TIMESTAMP, method STRING, endpoint STRING, page BIGINT, request_key STRING, status INT, "
        "body STRING"
    ),
    "replay_answers": (
        "id_answer BIGINT, endpoint STRING, request_key STRING, answered_at TIMESTAMP, status INT, body STRING"
    ),
    "replay_pages": (
        "fetched_at TIMESTAMP, method STRING, endpoint STRING, page BIGINT, request_key STRING, status INT, "
        "body STRING, after_endpoint STRING"
    ),
}

# Columns of the response log, in order.
LOG_COLUMNS = ["fetched_at", "method", "endpoint", "page", "request_key", "status", "body"]

# Primary keys the source promises; a repeat is a broken dump.
PRIMARY_KEYS: dict[str, str] = {
    "olt": "id_olt",
    "nap": "id_nap",
    "nap_salidas": "id_nap_salidas",
    "troncales_nap": "id_troncales_nap",
    "splitter": "id_splitter",
    "cross_port": "id_cross_port",
    "usuarios": "id_usuarios",
    "reservation_onu": "id_reservation_onu",
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SOURCE_SCHEMAS[name])
