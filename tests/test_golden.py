"""The edge cases of the instance report on a hand-built fixture."""

from meterbook.plans import outline, reports
from tests.builders import reseller_rows, usage_rows


def _fixture(spark):
    u = [
        ("Acme", "s1", "Virtual Machines", "Dv3", "D2", "east", 1000.25),
        ("Acme", "s1", "Virtual Machines", "Dv3", "D2", "east", 754.75),
        ("Acme", "s1", "Virtual Machines", "Dv3", "D2", "west", 1170.0),
        ("Acme", "s1", "Storage", "Blob", "Hot", "east", 9999.0),
        ("Acme", "s1", "virtual machines", "Dv3", "D2", "east", 9999.0),
        ("Bolt", "s2", "Virtual Machines", "Ev3", "E4", "east", 877.5),
        ("Bolt", "s2", "Virtual Machines", "Ev3", "E4", None, 500.0),
        ("Bolt", "s2", "Virtual Machines", "Ev3", "E4", "NA", 500.0),
        ("Cora", "S3", "Virtual Machines", "Fv2", "F2", "east", 585.0),
        ("Dune", "s4", "Virtual Machines", "Bs", "B1", "east", 293.0),
        ("Echo", "s5", "Virtual Machines", "Bs", "B1", "east", 292.5),
        ("Fern", "s6", "Virtual Machines", "Bs", "B1", "east", None),
        ("Fern", "s6", "Virtual Machines", "Bs", "B1", "east", float("nan")),
        ("Gale", "s7", "Virtual Machines", "Bs", "B1", "east", -600.0),
    ]
    usage = usage_rows(
        spark,
        [
            dict(zip(
                ["CustomerCompanyName", "SubscriptionId", "ServiceName", "ServiceType", "ResourceName", "Region",
                 "ConsumedQuantity"], r))
            for r in u
        ],
    )
    rs = [
        ("S1", "North", 10.0, None), ("s1", "North", 30.0, None),
        ("S2", "Zeta", 5.0, None), ("S2", "Alpha", 7.0, None),
        ("S3", "Mid", 1.0, None),
        ("S4", "Ghost", None, None),
        ("S5", None, 3.0, None), (None, "Orphan", 1.0, None), ("#N/A", "Orphan", 1.0, None),
        ("S7", "South", None, 2.0),
    ]
    resellers = reseller_rows(
        spark, [dict(zip(["SubscriptionId", "ResellerCompanyName", "Amount", "Seats"], r)) for r in rs]
        + [{"SubscriptionId": "S6", "ResellerCompanyName": "Stale", "MemberIndex": 1}]
    )
    return usage, resellers


EXPECTED = [
    ("Acme", "s1", "Dv3", "D2", "east", 1755, 3, "North"),
    ("Acme", "s1", "Dv3", "D2", "west", 1170, 2, "North"),
    ("Bolt", "s2", "Ev3", "E4", "east", 878, 2, "Alpha"),
    ("Cora", "S3", "Fv2", "F2", "east", 585, 1, None),
    ("Dune", "s4", "Bs", "B1", "east", 293, 1, None),
    ("Echo", "s5", "Bs", "B1", "east", 292, 0, None),
    ("Fern", "s6", "Bs", "B1", "east", 0, 0, None),
    ("Gale", "s7", "Bs", "B1", "east", -600, -1, "South"),
]


def test_instance_report_golden_rows_in_order(spark):
    usage, resellers = _fixture(spark)
    got = [tuple(r) for r in reports.instance_report(usage, resellers, market="US").collect()]
    assert got == EXPECTED


def test_legacy_report_blanks_one_resource_name(spark):
    usage, resellers = _fixture(spark)
    report = reports.report_rows(usage, resellers)
    got = [tuple(r)[1:] for r in outline.instance_report_legacy(report).collect()]
    expected = [list(r) for r in EXPECTED]
    expected[1][3] = None
    assert got == [tuple(r) for r in expected]


def test_outline_and_forward_fill_round_trip(spark):
    usage, resellers = _fixture(spark)
    report = reports.report_rows(usage, resellers)
    outlined = [tuple(r)[1:] for r in outline.outline_report_labels(report).collect()]
    assert outlined[1][:5] == (None, None, None, None, "west")
    filled = [tuple(r)[1:] for r in outline.forward_fill_labels(report).collect()]
    assert filled == EXPECTED


def test_lookup_never_crosses_markets(spark):
    usage = usage_rows(spark, [{"Market": "UK", "SubscriptionId": "s1", "ConsumedQuantity": 585.0}])
    resellers = reseller_rows(
        spark,
        [
            {"Market": "US", "SubscriptionId": "S1", "ResellerCompanyName": "Usa"},
            {"Market": "UK", "SubscriptionId": "S1", "ResellerCompanyName": "Brit"},
        ],
    )
    rows = reports.instance_report_all_markets(usage, resellers).collect()
    assert [(r.Market, r.ResellerCompanyName) for r in rows] == [("UK", "Brit")]


def test_no_rows_left_after_filter(spark):
    usage = usage_rows(spark, [{"ServiceName": "Storage"}])
    resellers = reseller_rows(spark, [{}])
    assert reports.instance_report_all_markets(usage, resellers).count() == 0
