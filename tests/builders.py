"""Small hand-built tables for tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from meterbook.schemas import RESELLER_LINES, USAGE_LINES

_T0 = dt.datetime(2026, 2, 1, 12, 0, 0)


def usage_rows(spark, rows):
    """Usage lines from dicts; unspecified columns get plain defaults."""
    defaults = {
        "LineId": 1,
        "Market": "US",
        "SourceFile": "US_RAW_FILE/2026-01/US_PartnerCenter_p000.xlsx",
        "ArrivedAt": _T0,
        "CustomerCompanyName": "Acme",
        "SubscriptionId": "s1",
        "ServiceName": "Virtual Machines",
        "ServiceType": "Dv3",
        "ResourceName": "D2",
        "Region": "east",
        "UsageDate": dt.datetime(2026, 1, 15),
        "Unit": "1 Hour",
        "ConsumedQuantity": 1.0,
        "PostTaxTotal": Decimal("1.00000000"),
        "ResellerCost": Decimal("0.50000000"),
        "Currency": "USD",
    }
    out = []
    for i, r in enumerate(rows):
        d = dict(defaults, LineId=i + 1)
        d.update(r)
        out.append(tuple(d[f.name] for f in USAGE_LINES.fields))
    return spark.createDataFrame(out, USAGE_LINES)


def reseller_rows(spark, rows):
    defaults = {
        "Market": "US",
        "ExportFile": "US_RAW_FILE/2026-01/US_CMPFile_p000.zip",
        "MemberIndex": 0,
        "MemberName": "reseller_export.csv",
        "ExportedAt": _T0,
        "SubscriptionId": "S1",
        "ResellerCompanyName": "North",
        "Amount": 1.0,
        "Seats": None,
    }
    out = []
    for r in rows:
        d = dict(defaults)
        d.update(r)
        out.append(tuple(d[f.name] for f in RESELLER_LINES.fields))
    return spark.createDataFrame(out, RESELLER_LINES)
