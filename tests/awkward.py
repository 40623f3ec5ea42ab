"""Generate a small warehouse dataset in which nearly every row is an edge case.

All names and values, including the malformed ones, are synthetic. They are sampled from small
value pools so that ties, duplicates, name collisions and boundary values occur frequently.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

# These two strings sort in opposite orders by code point and by UTF-16 code unit.
UNICODE_TEXTS = ["\uff5e", "\U0001f600"]
STAGES = [
    "Discovery",
    "Proposal",
    "proposal",
    "Proposal ",
    "Closed Won",
    "Closed Lost",
    "",
    *UNICODE_TEXTS,
    None,
]
OWNERS = ["Ash", "Blair", "Zoë", "Zoë", None]
DATE_TEXTS = [
    *(
        "2023-01-15",
        "2023-03-31",
        "2023-04-01",
        "2023-06-30",
        "2024-02-29",
        "2024-03-31",
        "9999-12-31",
        "0001-01-01",
    ),
    *(
        "2023-02-30",
        "2023-4-1",
        " 2023-04-01",
        "2023-04-01\n",
        "2023-04-01 00:00",
        "0000-01-01",
        "TBD",
        "",
        None,
    ),
]
MONEY_TEXTS = [
    *("900", "900.00", "100.5", "-20.25", "0", "-0.00", "007", "9999999999999999.99"),
    *(
        "1,250.00",
        "1e3",
        "+5",
        "5.",
        ".5",
        "1.234",
        " 7",
        "7\n",
        "٣",
        "12345678901234567",
        "TBD",
        "",
        None,
    ),
]
FIELD_VALUES = {
    "StageName": STAGES,
    "Owner": OWNERS,
    "CloseDate": DATE_TEXTS,
    "Amount": MONEY_TEXTS,
    "ForecastACV__c": MONEY_TEXTS,
    "Forecast_Total_ACV_Backup__c": MONEY_TEXTS,
    "stagename": STAGES,
    "Description": ['a "quoted"\tline\nand another', "x" * 3000, None],
}
AMOUNTS = [
    Decimal(text)
    for text in ("900.00", "100.50", "0.00", "-20.25", "0.01", "123456.78")
] + [None]

# Dates on and around reporting dates, period ends, run dates and daylight saving time transitions.
SALES_DAYS = [
    *(date(2023, 1, day) for day in (9, 10, 15, 16, 31)),
    *(
        date(2023, 3, 12),
        date(2023, 3, 31),
        date(2023, 4, 1),
        date(2023, 4, 15),
        date(2023, 11, 5),
    ),
    *(
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(2024, 2, 29),
        date(2024, 3, 16),
        date(2024, 3, 17),
    ),
    *(date(2024, 4, 15), date(2024, 5, 10), date(2024, 5, 11), date(2024, 5, 31)),
    *(date(2024, 6, day) for day in (13, 14, 15, 16)),
]
ACTIVITY_DAYS = [
    *SALES_DAYS,
    *(
        date(1970, 1, 1),
        date(2019, 12, 31),
        date(2020, 1, 1),
        date(2024, 7, 31),
        date(2024, 8, 1),
    ),
]
TIMES_OF_DAY = [
    timedelta(),
    timedelta(hours=1, minutes=59, seconds=59, microseconds=500_000),
    timedelta(hours=2, minutes=30),
    timedelta(hours=3),
    timedelta(hours=3, minutes=30, microseconds=1),
    timedelta(days=1, microseconds=-1),
]
LOAD_DELAYS = [
    timedelta(),
    timedelta(microseconds=1),
    timedelta(hours=12),
    timedelta(days=40),
    timedelta(days=-2),
]
RUN_BOUNDARIES = [
    datetime(2024, 5, 10, 12),
    datetime(2024, 5, 10, 12, 0, 0, 1),
    datetime(2024, 5, 30),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all source tables, keyed by table name."""
    rng = random.Random(seed)
    return {**_generate_sales_tables(rng), **_generate_shopfloor_tables(rng)}


def _random_timestamp(rng: random.Random, days: list[date]) -> datetime:
    return datetime.combine(rng.choice(days), datetime.min.time()) + rng.choice(
        TIMES_OF_DAY
    )


def _random_load_time(rng: random.Random, created_at: datetime | None) -> datetime:
    return (
        created_at + rng.choice(LOAD_DELAYS)
        if created_at and rng.random() < 0.7
        else rng.choice(RUN_BOUNDARIES)
    )


def _generate_sales_tables(rng: random.Random) -> dict[str, list[dict]]:
    pick = rng.choice
    opportunities = [
        {
            "opportunity_id": 2**40 + n,
            "opportunity_name": pick(
                ["Renewal", "renewal", "Renewal ", None, f"Deal {n}", f"Deal {n}"]
            ),
            "account_id": pick([1, 1, 2, 3, 99, None]),
            "opportunity_owner": pick([0, 1, 2, 3, 4, 99, None]),
            "created_date": pick(SALES_DAYS[: pick([5, len(SALES_DAYS)])]),
            "stage": pick([*STAGES, "Closed Won", "Closed Won", "Closed Lost"]),
            "close_date": pick([*SALES_DAYS, date(2019, 12, 31), None]),
            **{
                name: pick(AMOUNTS)
                for name in (
                    "amount",
                    "forecast_acv",
                    "forecast_total_acv_backup",
                    "existing_acv",
                )
            },
            "opportunity_currency": pick(["USD", "USD", "EUR", None]),
            "opportunity_record_type": pick(["Direct", None]),
            "deal_type": pick(["Renewal", "Renewal", "Upsell", None]),
            "revenue_type": pick(["Usage", None]),
        }
        for n in range(80)
    ]
    changes = []
    for n in range(15, 84):
        for _ in range(300 if n == 15 else pick([1, 2, 12, 25])):
            field = pick(list(FIELD_VALUES))
            changed_at = _random_timestamp(rng, SALES_DAYS)
            values = rng.sample(FIELD_VALUES[field], 3)
            for _ in range(pick([1, 1, 1, 2, 3, 7])):
                changes.append(
                    {
                        "id": rng.randrange(-(2**62), 2**62),
                        "opportunity_id": 2**40 + n,
                        "field": field,
                        "createddate": changed_at,
                        "old_value": pick(values),
                        "new_value": pick(values),
                        "loaded_at": _random_load_time(rng, changed_at),
                    }
                )
    return {
        "opportunity": opportunities,
        "field_history": rng.sample(changes, len(changes)),
        "crm_user": [
            {
                "id": n,
                "name": pick(OWNERS),
                "role": pick(["Seller", None]),
                "active": pick([True, True, False, None]),
            }
            for n in range(5)
        ],
        "crm_account": [
            {"id": n, "function_type": kind}
            for n, kind in enumerate(["Packer", "packer", "", None])
        ],
    }


def _generate_shopfloor_tables(rng: random.Random) -> dict[str, list[dict]]:
    pick = rng.choice
    kinds = {
        1: "company",
        2: "company",
        **dict.fromkeys(range(3, 8), "account"),
        8: "Site",
    }
    kinds |= dict.fromkeys(range(10, 26), "site")
    site_ids = [*[10] * 10, *range(11, 23), 3, 8, 999, None]

    def generate_rows(id_column: str, count: int, **column_values: list) -> list[dict]:
        rows = []
        for _ in range(count):
            random_day = date(2020, 1, 1) + timedelta(rng.randrange(1630))
            created_at = (
                _random_timestamp(rng, pick([ACTIVITY_DAYS, [random_day]]))
                if rng.random() < 0.95
                else None
            )
            row = {
                id_column: pick([None, 0, *rng.sample(range(300), 6)]),
                "site_id": pick(site_ids),
                "created_at": created_at,
                "loaded_at": _random_load_time(rng, created_at),
            }
            rows += [
                row | {name: pick(values) for name, values in column_values.items()}
                for _ in range(pick([1, 1, 1, 3]))
            ]
        return rows

    names = ["Plant", " Plant", None]
    parent_ids = [*range(1, 12), None]
    account_ids = [1, 2, 3, 4, 99, None]
    statuses = [
        "completed",
        "completed",
        "completed",
        "Completed",
        "completed ",
        "",
        None,
    ]
    line_kinds = ["production", "receipt_item", "Production"]
    directions = ["inbound", "outbound", "Inbound"]
    return {
        "org_units": [
            {
                "unit_id": unit,
                "kind": kinds[unit],
                "name": pick(names),
                "parent_id": pick(parent_ids),
            }
            for unit in kinds
        ],
        "crm_mapping": [
            {"site_id": pick([*site_ids, 24]), "crm_account_id": pick(account_ids)}
            for _ in range(24)
        ],
        "pallets": generate_rows("pallet_id", 400),
        "pallet_lines": generate_rows(
            "line_id", 400, kind=line_kinds, pallet_id=[None, *[0] * 30, *range(350)]
        ),
        "shipments": generate_rows(
            "shipment_id",
            400,
            shipped=[True, True, False, None],
            notes=["", *UNICODE_TEXTS, None],
        ),
        "receipts": generate_rows("receipt_id", 300, status=statuses),
        "work_orders": generate_rows("work_order_id", 200),
        "stock_transfers": generate_rows(
            "transfer_id",
            400,
            direction=directions,
            transfer_status=statuses,
            status=[0, 1, 1, None],
        ),
        "org_unit_changes": [
            {
                "change_id": change_id,
                "unit_id": pick([*kinds, 999]),
                "change_type": pick(["added", "moved", "moved", "Moved"]),
                "old_parent_id": pick(parent_ids),
                "loaded_at": pick(
                    [*RUN_BOUNDARIES, datetime(2020, 1, 1), datetime(2024, 7, 1)]
                ),
            }
            for change_id in rng.sample(range(1000), 90)
        ],
    }
