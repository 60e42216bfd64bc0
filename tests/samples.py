"""Small test tables. All values are synthetic, and the malformed lines are intentional."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wordwing.sources.schemas import FLIGHT_FIELDS, FLIGHT_KEY_COLUMNS, TABLE_SCHEMAS

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
NO_BREAK_SPACE, NEXT_LINE, LINE_SEPARATOR, ACUTE = map(chr, (0xA0, 0x85, 0x2028, 0x301))


def create_arrow_table(name, rows):
    """Build an Arrow table with a standard table's schema from tuples or dicts of a subset of columns."""
    columns = [column.split() for column in TABLE_SCHEMAS[name].split(",")]
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in columns])
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(rows, schema)


def create_df(spark, name, rows):
    return spark.createDataFrame(create_arrow_table(name, rows), TABLE_SCHEMAS[name])


def append_rows(data_dir, name, rows):
    """Append rows to a standard table as a new Parquet file and return the table's path."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )
    return str(table_dir)


def write_text_files(output_dir, **files):
    """Write each list of lines to a text file in ``output_dir`` and return the directory path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (output_dir / f"{name}.txt").write_bytes(
            "".join(f"{line}\n" for line in lines).encode()
        )
    return str(output_dir)


def read_output_lines(output_dir):
    """Read the lines of a job's part files in file name order."""
    parts = sorted(Path(output_dir).glob("part-*"))
    return [
        line for part in parts for line in part.read_bytes().decode().split("\n")[:-1]
    ]


def number_lines(lines, first_id=1, file_name="a.txt"):
    return [(line_id, file_name, line) for line_id, line in enumerate(lines, first_id)]


def make_flight(
    record_id=1, origin="ORD", dest="AAA", dep=800, arr=1000, delay=0, **changes
):
    """Build a record for a completed flight on 15 January 2008, overriding fields with ``changes``."""
    day = changes.get("flight_date") or date(2008, 1, 15)
    return {
        "record_id": record_id,
        "flight_year": day.year,
        "flight_month": day.month,
        "day_of_month": day.day,
        "flight_date": day,
        "unique_carrier": "AA",
        "flight_num": record_id,
        "origin": origin,
        "dest": dest,
        "dep_time": dep,
        "arr_time": arr,
        "arr_delay_minutes": delay,
        "cancelled": 0,
        "diverted": 0,
        "received_at": datetime(2008, 1, 16),
    } | changes


def field_texts(record):
    return [
        "" if record.get(name) is None else str(record[name]) for name in FLIGHT_FIELDS
    ]


def csv_line(record):
    def quote_field(text):
        return '"' + text.replace('"', '""') + '"' if set(text) & set('", ') else text

    return ",".join(map(quote_field, field_texts(record)))


def stored_row(record):
    fields = dict(zip(FLIGHT_FIELDS, field_texts(record)))
    row_key = "_".join(fields[name] for name in FLIGHT_KEY_COLUMNS)
    return row_key, fields["flight_year"], "~~".join(fields.values()) + "~"


CSV_HEADER = ",".join(f'"{name}"' for name in FLIGHT_FIELDS)

# Dates on and around the boundaries of the date ranges used by the queries.
DAYS = [
    date.fromisoformat(day)
    for day in (
        "2007-01-20 2007-05-31 2007-06-01 2007-10-01 2007-10-02 2007-10-05 2007-10-06"
        " 2007-12-31 2008-01-01 2008-01-01 2008-01-02 2008-05-31 2008-06-01 2008-10-03"
    ).split()
]
WORDS = [
    *"cat Cat CAT dog dog! bird fish the and ab c4t cat_x all-in don't a--bcd élan".split(),
    *"Mom mom mom pie, q1 now Owl Ñandú привет にまか 😀 gland٣".split(),
    f"e{ACUTE}lan",
    f"no{NO_BREAK_SPACE}break",
    f"ma{NEXT_LINE}ma",
    f"pa{LINE_SEPARATOR}",
    "ol\vive",
]


def _make_edge_case_flight(rng, record_id):
    def maybe_replace(default, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.06 else default

    def random_airport():
        code = rng.choice(["ORD", "JFK", "AAA", "BBB", "CCC"])
        return maybe_replace(code, "ord", "jfk", "ORD ", "", None)

    dep_minute = rng.randrange(0, 1441, 30)
    arr_minute = (dep_minute + rng.choice([150, 240, 300])) % 1440
    dep, arr = (minute // 60 * 100 + minute % 60 for minute in (dep_minute, arr_minute))
    signed_delay = rng.choice([-9, 0, 0, 14, 15, 30, 31, 200])
    record = make_flight(
        record_id, random_airport(), random_airport(), flight_date=rng.choice(DAYS)
    )
    return record | {
        "flight_date": maybe_replace(record["flight_date"], None),
        "day_of_month": maybe_replace(record["day_of_month"], 32, None),
        "unique_carrier": maybe_replace(rng.choice(["AA", "AA", "BB"]), "aa", "", None),
        "tail_num": maybe_replace(rng.choice(["T1", "T2", "T3"]), None),
        "flight_num": maybe_replace(rng.randrange(6), None),
        "origin_city_name": maybe_replace(
            "Town, ST", 'The "Field"', "til~de", "two~~tildes", "end~"
        ),
        "crs_dep_time": maybe_replace(
            f"{dep:04}", "08:35", "2575", "835", "0835\n", None
        ),
        "dep_time": maybe_replace(dep, 2575, -5, 99999, None),
        "arr_time": maybe_replace(arr, 2400, -5, 99999, None),
        "dep_delay": maybe_replace(rng.choice([-5, 0, 1, 30, 400]), None),
        "taxi_out": maybe_replace(rng.randrange(5, 30), None),
        "arr_delay": maybe_replace(signed_delay, None),
        "arr_delay_minutes": maybe_replace(max(signed_delay, 0), -700, None),
        "cancelled": maybe_replace(0, 1, 1, 2, None),
        "diverted": maybe_replace(0, 1, 2, None),
        "crs_elapsed_time": maybe_replace(rng.choice([60, 90, 240]), -30, None),
        "actual_elapsed_time": maybe_replace(rng.choice([60, 89, 240]), None),
        "distance_miles": 500,
        "carrier_delay": rng.choice([None, 0, -1, 10]),
        "nas_delay": rng.choice([None, 5]),
        "received_at": datetime(2007, 10, 4)
        + timedelta(hours=rng.randrange(0, 48, 12)),
    }


def _make_edge_case_record(rng):
    """Generate a raw flight record. About a third share one hot row key, with few distinct values."""
    if rng.random() < 1 / 3:
        return make_flight(
            delay=rng.choice([1, 1, 1, 2]), dest=rng.choice(["AAA", "AAA", "AAA", ""])
        )
    record = _make_edge_case_flight(rng, 0) | {"crs_dep_time": "0835"}
    edge_case_values = {
        "arr_delay_minutes": [
            "15.90",
            "-3.70",
            "NA",
            "1,204",
            " 7",
            "1234567890",
            "5.",
        ],
        "cancelled": ["0.00", "1.00", "0.9"],
        "flight_month": ["01", "x"],
        "flight_year": ["", "2008.00", "2008~"],
        "flight_date": ["2008-02-30", "10/02/2007", "2007-10-2"],
        "unique_carrier": ["A_B"],
    }
    for name, values in edge_case_values.items():
        if rng.random() < 0.08:
            record[name] = rng.choice(values)
    return record


def _make_edge_case_csv_line(rng):
    line = csv_line(_make_edge_case_record(rng))
    malformed_lines = [
        "",
        " ",
        CSV_HEADER,
        "# note",
        line[:40],
        f"{line},more",
        f'{line}"',
        f'"a"b{line}',
    ]
    return rng.choice(malformed_lines) if rng.random() < 0.08 else line


def _random_text(rng, word_limit):
    separators = [" ", " ", " ", "  ", "\f", ". "]
    return "".join(
        rng.choice(WORDS) + rng.choice(separators)
        for _ in range(rng.randrange(word_limit))
    )


def make_edge_case_tables(seed=7):
    """Generate all standard tables with ties, duplicates, hot keys, nulls and boundary values."""
    rng = random.Random(seed)
    monday = datetime(2009, 1, 5)

    def add_duplicates(rows):
        return rng.sample(rows + rows[:1] * 20 + rng.sample(rows, 10), len(rows) + 30)

    def make_line_rows(texts):
        file_names = ["a", "a", "b 2008_01"]
        return [
            (3 * n - 30, rng.choice(file_names), text) for n, text in enumerate(texts)
        ]

    def random_doc_key():
        return rng.choice(["7", "7", "", "a:b", "9", "10", str(rng.randrange(100))])

    def random_doc_line():
        template = rng.choice(
            ["{}\t{}"] * 12 + ["{}\t{}\t\t", "{}\t\t{}", "{}{}", "{}\t{}\tx", ""]
        )
        return template.format(random_doc_key(), _random_text(rng, 12))

    def random_phrase():
        return (
            None
            if rng.random() < 0.1
            else _random_text(rng, 4) + rng.choice(["", "", "", "unheard"])
        )

    def random_timestamp():
        return monday + timedelta(hours=3 * rng.randrange(6))

    def make_event(event_id):
        midnight = rng.choice(
            [monday, monday, datetime(1970, 1, 1), datetime(1901, 2, 3)]
        )
        ts = midnight + timedelta(
            hours=6 * rng.randrange(-2, 3), microseconds=rng.randrange(-1, 2)
        )
        event_type = rng.choice(
            ["view", "view", "purchase", "purchase", "View", "purchase ", None]
        )
        user_id = rng.choice([1, 1, 1, 2, None])
        value = rng.choice([0.25, 3.0, None])
        return event_id, None if rng.random() < 0.05 else ts, user_id, event_type, value

    airport_codes = ["ORD", "ord", "JFK", "AAA", "ZZZ", "", None]
    days = [*DAYS, None, None]
    rows_by_key = {
        row[0]: row
        for row in (stored_row(_make_edge_case_record(rng)) for _ in range(300))
    }
    valid_payload = stored_row(make_flight(delay=9))[2]
    return {
        "flights": add_duplicates(
            [_make_edge_case_flight(rng, 7 * n - 70) for n in range(1200)]
        ),
        "flight_csv": make_line_rows(
            [_make_edge_case_csv_line(rng) for _ in range(1500)]
        ),
        "flight_store": [
            *rows_by_key.values(),
            ("nokey", "2008", valid_payload),
            ("2008-01-01_ZZ", "2008", valid_payload[:-1]),
            ("2008-01-02_ZZ_X_1", "2007", valid_payload),
            ("2008-01-03_ZZ_X_1", "2008", "short~~row~"),
            ("2008-01-04_ZZ_X_1", "2008", ""),
        ],
        "airports": [("ORD",), ("ord",), ("jfk",), ("AAA",), ("BBB",)],
        "trip_requests": [
            (n, *rng.choices(airport_codes, k=2), *rng.choices(days, k=2))
            for n in range(300)
        ],
        "text_lines": make_line_rows(["\t" + _random_text(rng, 9) for _ in range(200)])
        + [(9999, "blank", " ")],
        "doc_lines": make_line_rows([random_doc_line() for _ in range(200)]),
        "doc_topics": [
            (3 * n, rng.choice(["x", "y", None]), n % 4 == 0) for n in range(100)
        ],
        "doc_edits": add_duplicates(
            [
                (n, str(rng.randrange(6, 16)), random_timestamp(), random_phrase())
                for n in range(40)
            ]
        ),
        "documents": [(n - 5, random_phrase()) for n in range(300)],
        "searches": add_duplicates(
            [(n, random_timestamp(), random_phrase()) for n in range(100)]
        ),
        "saved_searches": [(-1, "cat cat"), *((n, random_phrase()) for n in range(30))],
        "events": add_duplicates([make_event(n // 2) for n in range(200)]),
    }


def write_tables(data_dir, tables, n_files=3):
    """Write each table as ``n_files`` Parquet files and return the data directory path."""
    for name, rows in tables.items():
        for part in range(n_files):
            append_rows(data_dir, name, rows[part::n_files])
    return str(data_dir)
