"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they run inside whole-stage code generation with no Python on
the executors.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# A leading decimal number as a lenient parser reads it: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent, after any leading white space.
_LEADING_NUMBER = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
# A coordinate stored cleanly: optional minus, digits, optional fraction.
_CLEAN_COORDINATE = r"^-?[0-9]+(\.[0-9]+)?\z"
# Characters removed from a VLAN name before it is sent: digits, space, @ . ; - and double quote.
_VLAN_NAME_JUNK = r'[0-9 @.;\-"]'


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_number(c: Column | str) -> Column:
    """The leading number of a text as a double; 0.0 when there is none or the text is NULL.

    ``'-25,5'`` gives -25.0, ``'n/a'`` gives 0.0, ``' 1e2x'`` gives 100.0.
    """
    text = F.regexp_extract(col_of(c), _LEADING_NUMBER, 1)
    return F.coalesce(text.try_cast("double"), F.lit(0.0))


def is_clean_coordinate(c: Column | str) -> Column:
    return F.trim(col_of(c)).rlike(_CLEAN_COORDINATE)


def scrub_name(c: Column | str) -> Column:
    """A VLAN name without digits, spaces, '@', '.', ';', '-' or '"'; NULL gives ''."""
    return F.regexp_replace(F.coalesce(col_of(c), F.lit("")), _VLAN_NAME_JUNK, "")


def classify_service(c: Column | str) -> Column:
    """Service type from the raw (untrimmed) name, compared upper-cased."""
    u = F.upper(col_of(c))
    return (F.when(u == "GESTION", F.lit("MANAGEMENT"))
            .when(u == "VOIP", F.lit("TELEPHONY"))
            .when(u.contains("INTERNET"), F.lit("INTERNET"))
            .otherwise(F.lit("DATA")))


def mac_normal_form(c: Column | str) -> Column:
    """A MAC without spaces, ':' and '-', upper-cased."""
    return F.upper(F.regexp_replace(col_of(c), "[ :\\-]", ""))


def code_normal_form(c: Column | str) -> Column:
    """A box code without leading and trailing spaces, upper-cased; inner characters unchanged."""
    return F.upper(F.btrim(col_of(c), F.lit(" ")))


def near_form(c: Column | str) -> Column:
    """Trimmed of spaces and upper-cased: two names equal in this form differ only by case or spaces."""
    return F.upper(F.btrim(col_of(c), F.lit(" ")))


PLACEHOLDER_MAC = "000000000000"


def nonempty_line(c: Column | str) -> Column:
    """A phone field holds a line when it is neither NULL, '' nor '0'."""
    x = col_of(c)
    return F.coalesce(~x.isin("", "0"), F.lit(False))


def mask_secret(c: Column | str) -> Column:
    """NULL stays NULL, '' stays '', any other value becomes '***'."""
    x = col_of(c)
    return F.when(x.isNull() | (x == ""), x).otherwise(F.lit("***"))


def template_concat(*parts: Column | str) -> Column:
    """Text interpolation in which NULL parts read as ''."""
    return F.concat(*[F.coalesce(col_of(p).cast("string"), F.lit("")) for p in parts])


def strict_concat(*parts: Column | str) -> Column:
    """Concatenation that is NULL when any part is NULL."""
    return F.concat(*[col_of(p).cast("string") for p in parts])


def first_chars(c: Column | str, n: int) -> Column:
    """The first ``n`` characters (not bytes)."""
    return F.substring(col_of(c), 1, n)


# ---- splitters and ports --------------------------------------------------------------------

def generate_ports(outlets: Column | str) -> Column:
    """Ports of a splitter with ``outlets`` outputs: 'input 0', then 'output 1' .. 'output n'.

    NULL or fewer than one output gives only the input. Returns array<struct<port_index, name, type>>.
    """
    n = F.coalesce(F.greatest(col_of(outlets), F.lit(0)), F.lit(0))
    return F.transform(
        F.sequence(F.lit(0), n),
        lambda i: F.struct(
            i.alias("port_index"),
            F.when(i == 0, F.lit("input 0")).otherwise(F.concat(F.lit("output "), i.cast("string"))).alias("name"),
            F.when(i == 0, F.lit("INPUT")).otherwise(F.lit("OUTPUT")).alias("type"),
        ),
    )


def port_count(outlets: Column | str) -> Column:
    return F.coalesce(F.greatest(col_of(outlets), F.lit(0)), F.lit(0)) + 1


def splitter_type(outlets: Column | str) -> Column:
    """'SPLITTER_1X' followed by the output count; 'SPLITTER_1X2' when it is NULL."""
    return F.concat(F.lit("SPLITTER_1X"), F.coalesce(col_of(outlets).cast("string"), F.lit("2")))


def splitter_balancing(outlets: Column | str) -> Column:
    """'BALANCING_50x50' for a 1x2 splitter, NULL otherwise."""
    return F.when(col_of(outlets) == 2, F.lit("BALANCING_50x50"))


def output_port_key(port_name: Column | str) -> Column:
    """The number written after 'output port ' in a target port name, as text; NULL if absent.

    Port matching compares this text with the wanted number, so 'output port 1' never matches 11.
    """
    key = F.regexp_extract(col_of(port_name), r"output port (-?[0-9]+)", 1)
    return F.when(key != "", key)


def trailing_number(c: Column | str) -> Column:
    """The integer at the very end of a text after a space ('SP output port 12' gives 12)."""
    d = F.regexp_extract(col_of(c), r" ([0-9]+)\z", 1)
    return F.when(d != "", d.try_cast("int"))


# ---- time -----------------------------------------------------------------------------------

def as_utc(ts: datetime | None) -> datetime:
    if ts is None:
        return datetime.now(timezone.utc)
    if ts.tzinfo is None:
        return ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc)


def iso_created_date(ts: datetime | None) -> str:
    """The ISO-8601 UTC form the target expects for createdDate, with milliseconds and 'Z'."""
    t = as_utc(ts)
    return t.strftime("%Y-%m-%dT%H:%M:%S.") + f"{t.microsecond // 1000:03d}Z"


def run_stamp(ts: datetime | None, zone: str = "Europe/Berlin") -> str:
    """Year-month-day-hour-minute-second in the operator's local time, for output folder names."""
    from zoneinfo import ZoneInfo

    return as_utc(ts).astimezone(ZoneInfo(zone)).strftime("%Y-%m-%d-%H-%M-%S")
