"""Generate small, seeded fuzz versions of all input tables, full of schema-valid edge cases.

Values are drawn from short lists, so ties, duplicates and key collisions are common. All data,
including the agent replies and the malformed text, is synthetic.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from driftmend.plans.model import MONEY_COLUMNS, RAW

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
PICKUPS = [
    "1999-12-31 23:59:59",
    "2021-12-31 23:59:59.999999",
    "2022-01-01 00:00:00",
    "2022-01-31 23:59:59.999999",
    "2022-02-01 00:00:00",
    "2022-03-13 01:55:00.120",
    "2022-03-13 02:30:00",
    "2022-05-14 23:59:59",
    "2022-05-15 00:00:00",
    "2022-07-04 12:00:00.000001",
    "2022-11-06 01:30:00",
    "2023-01-01 00:00:00",
]
TAXI_TYPES = ["yellow"] * 12 + ["green", "Green", "", ' e,"bike" \N{TAXI}']
PAYMENT_NAMES = [
    "",
    'say "card", twice',
    " cash\t",
    "line\nbreak",
    "null",
    "unknown",
    "\N{TAXI}",
]
NUMERALS = [
    "1",
    " 2.0 ",
    "+3",
    "-0.5",
    "1,5",
    "",
    "n/a",
    "5.",
    ".5",
    "1e3",
    "NaN",
    "4\n",
    "\t4",
]
KEYS = (
    "ROOT_CAUSE WHY ACCEPTANCE_CRITERIA SUMMARY BLAST_RADIUS DECISION DECISION DECISION CONFIDENCE "
    "CORRECTNESS QUALITY RATIONALE CORRECTNESS_CONTRACT MINIMALITY NO_DEAD_CODE OVERALL REASON"
).split()
FIELD_VALUES = [
    *[
        "",
        "none",
        "None ",
        "approve",
        "Approved.",
        "APPROVE",
        "reject",
        "do not approve",
        "85%",
    ],
    *[".8", "8.", "-1e-1", "0.9", "8/10", "7 - fine", "9: ok ", "3 -", "about 6"],
    "9" * 25 + " - x",
]
WHITESPACE = [
    "",
    " ",
    " ",
    "\t",
    "\r",
    "\N{NO-BREAK SPACE}",
    "\N{LINE SEPARATOR}",
    "\n",
    "\n \n",
]
BULLETS = [
    "- a",
    "* **b** ",
    "\t-c -",
    "-",
    "- ",
    "--",
    "\N{NO-BREAK SPACE}- d",
    "",
    "x" * 230,
]
SQL_LINES = [
    *[
        "select",
        "  t.payment_type,",
        "  t.PAYMENT_METHOD, ",
        "COALESCE( payment_method, 0)",
        "",
    ],
    *["on k.payment_type_id = 1\r", "prior_payment_type", "Payment_Type2"],
    *["-- \N{TAXI} a.b", "x$1"],
]


def write_fuzz_tables(output_dir: Path, seed: int = 7, n_rows: int = 400) -> None:
    """Write the ten input tables as Parquet; the largest has about ``n_rows`` rows."""
    rng = random.Random(seed)

    def write(name: str, rows: list[dict], schema: dict[str, str]) -> None:
        arrow_schema = pa.schema(
            {column: ARROW_TYPES[dtype] for column, dtype in schema.items()}
        )
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schema), output_dir / f"{name}.parquet"
        )

    raw_trips = _generate_trips(rng, n_rows, loads=[1, 2, 3])
    write("raw_trips", raw_trips, RAW.schema)
    write("incoming_trips", _generate_trips(rng, n_rows // 2, loads=[3, 4]), RAW.schema)
    write(
        "drifted_trips",
        *_generate_drifted_trips(
            rng, raw_trips[::2] + _generate_trips(rng, n_rows // 10, loads=[5])
        ),
    )
    for taxi_type in ("yellow", "green"):
        write(
            f"{taxi_type}_tripdata",
            *_generate_source_trips(
                rng, _generate_trips(rng, n_rows // 2, [1]), taxi_type
            ),
        )
    lookup_rows = [
        {"payment_type_id": code, "payment_type_name": name}
        for code, name in enumerate(PAYMENT_NAMES)
    ]
    write(
        "payment_lookup",
        lookup_rows,
        {"payment_type_id": "bigint", "payment_type_name": "string"},
    )
    write("repair_candidates", *_generate_candidates(rng))
    write("sql_assets", *_generate_assets(rng, n_rows // 4))
    write("repair_incidents", *_generate_incidents(rng, n_rows // 20))
    write(
        "agent_replies", *_generate_replies(rng, n_rows, n_incidents=n_rows // 20 + 1)
    )


def generate_reply(rng: random.Random) -> str | None:
    """Generate a reply of possibly malformed fields, bullets and code fences, or rarely None."""
    lines = []
    for _ in range(rng.randrange(12)):
        key = rng.choice([str.upper, str.upper, str.lower, str.title])(rng.choice(KEYS))
        prefix = rng.choice(["", "", "", "", "", " ", "**", "x\r"])
        draw = rng.random()
        if draw < 0.6:
            value = (
                rng.choice(WHITESPACE)
                + rng.choice(FIELD_VALUES)
                + rng.choice(WHITESPACE)
            )
            lines.append(f"{prefix}{key}:{value}")
        elif draw < 0.85:
            lines += [
                f"{prefix}{key}:{rng.choice(WHITESPACE)}",
                *rng.choices(BULLETS, k=3),
            ]
        else:
            open_fence = rng.choice(["```sql", "```SQL", "```"])
            close_fence = rng.choice(["```", "``"])
            lines += [open_fence, _generate_sql(rng), close_fence]
    return "\n".join(lines) if rng.random() < 0.97 else None


def _choice_or_null(
    rng: random.Random, options: list, null_rate: float = 0.08
) -> object:
    return None if rng.random() < null_rate else rng.choice(options)


def _generate_trips(rng: random.Random, n_trips: int, loads: list[int]) -> list[dict]:
    rows = []
    for _ in range(n_trips):
        pickup = datetime.fromisoformat(rng.choice(PICKUPS))
        zones = rng.choice([(1, 23), (1, 23), (12, 3), (None, 123), (123, None)])
        dropoffs = [pickup + timedelta(minutes=m) for m in (9, 9, 9, 9, 9, 75.5, 0, -3)]
        row = {
            **{
                name: _choice_or_null(rng, [0.0, 0.0, 0.5, -0.5])
                for name in MONEY_COLUMNS
            },
            "vendor_id": _choice_or_null(rng, [1, 1, 2, 2**60 + loads[0]]),
            "pickup_datetime": _choice_or_null(rng, [pickup]),
            "dropoff_datetime": _choice_or_null(
                rng, dropoffs, 0.1 if pickup.year != 2022 else 0.002
            ),
            "passenger_count": _choice_or_null(rng, [1.0, 1.0, 1.0, 2.5, 3.5, 0.0]),
            "trip_distance": _choice_or_null(rng, [1.25, 4.0, 0.0, 100.0, 250.0, -1.0]),
            "ratecode_id": _choice_or_null(rng, [1.0, 99.0]),
            "store_and_fwd_flag": _choice_or_null(rng, ["Y", "N", "N", "y", " N", ""]),
            "pu_location_id": zones[0],
            "do_location_id": zones[1],
            "payment_type": _choice_or_null(rng, [0, 1, 1, 2, 3, 4, 5, 6, 9, -1]),
            "fare_amount": _choice_or_null(rng, [8.0, 8.0, 12.5, 0.0, 90.0, 3e7, -8.0]),
            "total_amount": _choice_or_null(rng, [8.0, 9.0, 13.125, 0.0, 3e7, -9.0]),
            "taxi_type": rng.choice(TAXI_TYPES),
            "extracted_at": datetime(2022, 3, 13, 2, rng.choice(loads)),
        }
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def _generate_drifted_trips(
    rng: random.Random, trips: list[dict]
) -> tuple[list[dict], dict[str, str]]:
    renames = {"payment_type": "payment_method", "tip_amount": "gratuity_amount"}
    schema = {renames.get(name, name): dtype for name, dtype in RAW.schema.items()}
    del schema["airport_fee"]
    schema |= {"ratecode_id": "string", "congestion_surcharge": "string"}
    schema |= {"dispatch_channel": "bigint", "booking_fee": "double"}
    rows = [
        {renames.get(name, name): value for name, value in row.items()}
        | {
            "ratecode_id": _choice_or_null(rng, NUMERALS),
            "congestion_surcharge": _choice_or_null(rng, NUMERALS[:4]),
            "dispatch_channel": _choice_or_null(rng, [1, 2, 3]),
        }
        for row in trips
    ]
    return rows, schema


def _generate_source_trips(
    rng: random.Random, trips: list[dict], taxi_type: str
) -> tuple[list[dict], dict]:
    prefix = "tpep" if taxi_type == "yellow" else "lpep"
    renames = {
        name: name.replace("_", "") for name in RAW.schema if name.endswith("_id")
    }
    renames |= {
        name: f"{prefix}_{name}" for name in ("pickup_datetime", "dropoff_datetime")
    }
    columns = [name for name in RAW.schema if name not in ("taxi_type", "extracted_at")]
    schema = {
        "source_file": "string",
        **{renames.get(c, c): RAW.schema[c] for c in columns},
    }
    rows = [
        {renames.get(name, name): value for name, value in row.items()} for row in trips
    ]
    for row in rows:
        month = rng.choice(
            ["2021-12", "2022-01", "2022-02", "2022-03", "2022-05", "2022-07"]
        )
        row["source_file"] = f"{taxi_type}_tripdata_{month}.parquet"
    if taxi_type == "green":
        del schema["airport_fee"]
        schema |= {
            "passenger_count": "bigint",
            "ehail_fee": "double",
            "trip_type": "int",
        }
        for row in rows:
            row |= {
                "passenger_count": _choice_or_null(rng, [1, 2]),
                "trip_type": _choice_or_null(rng, [1, 2]),
            }
    return rows, schema


def _generate_candidates(rng: random.Random) -> tuple[list[dict], dict[str, str]]:
    columns = [
        "payment_method",
        "PAYMENT_method",
        "dispatch_channel",
        "vendor_id",
        "extra",
        "a.b",
    ]
    rows = [
        {
            "candidate_id": candidate_id,
            "code_column": rng.choice(columns),
            "join_column": rng.choice(columns[:4]),
            "default_code": _choice_or_null(rng, [0, 5], 0.6),
        }
        for candidate_id in rng.sample(range(-5, 100), 24)
    ]
    dtypes = ("bigint", "string", "string", "bigint")
    return rows, dict(zip(rows[0], dtypes))


def _generate_sql(rng: random.Random) -> str:
    return "\n".join(rng.choices(SQL_LINES, k=rng.randrange(6)))


def _generate_assets(
    rng: random.Random, n_assets: int
) -> tuple[list[dict], dict[str, str]]:
    prefixes = ["s.a", "S.a", "s.\N{TAXI}", "s.\N{EURO SIGN}"]
    names = [rng.choice(prefixes) + str(i) for i in range(n_assets)]
    rows = [
        {
            "asset_name": name,
            "depends_on": _choice_or_null(
                rng, [rng.choices([*names, None, "x"], k=rng.randrange(4))]
            ),
            "sql_text": _choice_or_null(
                rng, [_generate_sql(rng), "select 1", "payment_method", ""]
            ),
        }
        for name in names
    ]
    schema = dict.fromkeys(
        ["asset_name", "strategy", "depends_on", "sql_text"], "string"
    )
    return rows, schema | {"depends_on": "array<string>"}


def _generate_incidents(
    rng: random.Random, n_incidents: int
) -> tuple[list[dict], dict[str, str]]:
    schema = {
        "incident_id": "bigint",
        "asset_name": "string",
        "opened_at": "timestamp_ntz",
        "renamed_from": "string",
        "renamed_to": "string",
        "max_attempts": "int",
        "quality_min": "int",
        "error_text": "string",
        "current_sql": "string",
    }
    rows = [
        (
            incident_id,
            "s.a0",
            datetime(2022, 2, 1),
            *rng.choice([("payment_type", "payment_method")] * 3 + [("a.b", "x$1")]),
            rng.choice([0, 1, 2, 3, 3, 5]),
            rng.choice([0, 7, 9]),
            _choice_or_null(
                rng, ["", "\N{NO-BREAK SPACE}no such column\n", "\N{TAXI}" * 210]
            ),
            _generate_sql(rng),
        )
        for incident_id in range(n_incidents)
    ]
    return [dict(zip(schema, row)) for row in rows], schema


def _generate_replies(
    rng: random.Random, n_replies: int, n_incidents: int
) -> tuple[list[dict], dict[str, str]]:
    schema = {
        "reply_id": "bigint",
        "incident_id": "bigint",
        "attempt_n": "int",
        "agent": "string",
        "replied_at": "timestamp_ntz",
        "reply_text": "string",
    }
    rows = []
    for reply_id in range(n_replies):
        agent = rng.choice(
            ["diagnoser", "fixer", "reviewer", "assessor"] * 5 + ["Fixer"]
        )
        replied_at = datetime(2022, 2, rng.randint(1, 2))
        row = (
            reply_id,
            rng.randrange(n_incidents),
            rng.randrange(5),
            agent,
            replied_at,
            generate_reply(rng),
        )
        rows += [dict(zip(schema, row))] * rng.choice([1, 1, 2])
    rng.shuffle(rows)
    return rows, schema
