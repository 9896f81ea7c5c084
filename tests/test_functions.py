"""Column functions on small hand-made values, odd ones included."""

from pyspark.sql import functions as F

from fibrelift.functions import columns as C


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_lenient_number(spark):
    df = one_col(spark, ["-25.5", "-25,5", "n/a", None, " 1e2x", "", "  -57.25 ", ".5", "-", "0"])
    got = [r[0] for r in df.select(C.lenient_number("v")).collect()]
    assert got == [-25.5, -25.0, 0.0, 0.0, 100.0, 0.0, -57.25, 0.5, 0.0, 0.0]


def test_scrub_and_classify(spark):
    df = one_col(spark, ["Internet-14", 'a@b.c;"d"_9', None, "Gestion", "voip", "VOIP 2", "x-internet", "GESTION "])
    rows = df.select(C.scrub_name("v"), C.classify_service("v")).collect()
    assert [r[0] for r in rows] == ["Internet", "abcd_", "", "Gestion", "voip", "VOIP", "xinternet", "GESTION"]
    assert [r[1] for r in rows] == ["INTERNET", "DATA", "DATA", "MANAGEMENT", "TELEPHONY", "DATA", "INTERNET", "DATA"]


def test_generate_ports_and_splitter_attributes(spark):
    df = spark.createDataFrame([(2,), (None,), (-1,), (0,), (8,)], "n int")
    rows = df.select(F.transform(C.generate_ports("n"), lambda p: p["name"]).alias("ports"),
                     C.splitter_type("n"), C.splitter_balancing("n"), C.port_count("n")).collect()
    assert rows[0][0] == ["input 0", "output 1", "output 2"]
    assert rows[1][0] == ["input 0"] and rows[2][0] == ["input 0"] and rows[3][0] == ["input 0"]
    assert len(rows[4][0]) == 9
    assert [r[1] for r in rows] == ["SPLITTER_1X2", "SPLITTER_1X2", "SPLITTER_1X-1", "SPLITTER_1X0", "SPLITTER_1X8"]
    assert [r[2] for r in rows] == ["BALANCING_50x50", None, None, None, None]
    assert [r[3] for r in rows] == [3, 1, 1, 1, 9]


def test_mac_and_code_forms(spark):
    df = one_col(spark, ["02:00:aa:bb:cc:dd", "02-00-AA-BB-CC-DD ", "0200aabbccdd", "00:00:00:00:00:00", None])
    got = [r[0] for r in df.select(C.mac_normal_form("v")).collect()]
    assert got[:3] == ["0200AABBCCDD"] * 3 and got[3] == C.PLACEHOLDER_MAC and got[4] is None
    codes = one_col(spark, [" nap-1 ", "NAP-1", "NAP 1"])
    assert [r[0] for r in codes.select(C.code_normal_form("v")).collect()] == ["NAP-1", "NAP-1", "NAP 1"]


def test_output_port_key_is_exact(spark):
    df = one_col(spark, ["SP output port 1", "SP output port 11", "output port 0", "output 3", "input 0", None,
                         "output port -1"])
    got = [r[0] for r in df.select(C.output_port_key("v")).collect()]
    assert got == ["1", "11", "0", None, None, None, "-1"]
    assert [r[0] for r in df.select(C.trailing_number("v")).collect()] == [1, 11, 0, 3, 0, None, None]


def test_presence_mask_concat(spark):
    df = spark.createDataFrame([("0", None, "pw"), ("", "5550101", ""), (None, None, None)], "a string, b string, c string")
    rows = df.select(C.nonempty_line("a") | C.nonempty_line("b"), C.mask_secret("c"),
                     C.template_concat("a", F.lit("_5G")), C.strict_concat(F.lit("X:"), "b")).collect()
    assert [r[0] for r in rows] == [False, True, False]
    assert [r[1] for r in rows] == ["***", "", None]
    assert [r[2] for r in rows] == ["0_5G", "_5G", "_5G"]
    assert [r[3] for r in rows] == [None, "X:5550101", None]


def test_stamps():
    from datetime import datetime, timezone

    ts = datetime(2026, 11, 2, 6, 0, 0, tzinfo=timezone.utc)
    assert C.run_stamp(ts) == "2026-11-02-07-00-00"
    assert C.iso_created_date(ts) == "2026-11-02T06:00:00.000Z"


def test_near_flag_groups_forms_and_null_forms(spark):
    from fibrelift.operators.compare import compare_keys, near_flag

    # Keys whose form is their upper-cased text; '' and NULL keys have a NULL form.
    src = spark.createDataFrame([("aa",), ("bb",), ("",), ("cc",)], "k string")
    tgt = spark.createDataFrame([("AA",), ("cc",), (None,), ("dd",)], "k string")
    form = F.when(F.col("k") != "", F.upper("k"))
    got = {(r["k"], r["status"], r["near"]) for r in near_flag(compare_keys(src, tgt, "k"), "k", form).collect()}
    assert got == {("aa", "SOURCE_ONLY", True), ("AA", "TARGET_ONLY", True), ("bb", "SOURCE_ONLY", False),
                   ("cc", "BOTH", False), ("dd", "TARGET_ONLY", False), ("", "SOURCE_ONLY", True),
                   (None, "TARGET_ONLY", True)}
