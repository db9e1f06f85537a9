"""Small edge-case tables. All values, including the corrupted text, are synthetic."""

import random
from datetime import date, datetime, timedelta

from healthspark import schemas
from healthspark.schemas import FEEDS, Feed, Table

NAN, INFINITY = float("nan"), float("inf")
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
NO_BREAK = "\xa0"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"

# The data is skewed towards subject 1; subjects 7 to 9 have no rows in the daily tables.
SUBJECTS = [1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 9]

VALID_TIMES = [
    "2025-03-01",
    " 2025-03-01  ",
    "2025-03-01 18:05:00",
    "2025-03-01t18:05:00",
    "3/1/2025",
    "03/02/2025",
    "MARCH 01, 2025 06:05:00 pm",
    "March 2, 2025 12:00:00 AM",
    "March 2, 2025 12:00:00 PM",
    "March 9, 2025 2:30:00 AM",
    "2025-03-09 02:30:00",
    "2025-03-10T23:59:59",
    "2024-02-29",
    "May 5, 2024 11:59:59 PM",
    "1582-10-10",
    "October 10, 1582 1:00:00 AM",
]
INVALID_TIMES = [
    None,
    "",
    "Totals",
    "2025-02-29",
    "2025-3-1",
    "0000-01-01",
    "2025-03-01 24:00:00",
    "2025-03-01 23:59:60",
    "2025-03-01 18:05",
    "2025-03-01T18:05:00Z",
    "2025-03-01 18:05:00.5",
    "2025-03-01\n",
    "\t2025-03-01",
    "２０２５-03-01",
    "13/1/2025",
    "0/1/2025",
    "3/1/25",
    "Mar 1, 2025 6:05:00 PM",
    "April 31, 2025 6:05:00 PM",
    "March 1, 2025 13:05:00 PM",
    "March 1, 2025 0:05:00 AM",
    "March 1, 2025",
]
NUMBER_TEXTS = {
    "12": 12.0,
    " 1,250 ": 1250.0,
    "0.5": 0.5,
    "-2.5": -2.5,
    "+.25": 0.25,
    "7.": 7.0,
    "1e3": 1000.0,
    "25E-2": 0.25,
    ",1,,2": 12.0,
    "3000000000": 3e9,
    **dict.fromkeys(
        ["", "--", "nan", "Infinity", "3d", "2f", "0x1p3", "12 km", "1.2.5", "1 2"]
    ),
    **dict.fromkeys([".", "e5", "1e", "1e999", "\t5", "5\n", "٣", None]),
}
NUMERIC_VALUES = [
    None,
    NAN,
    INFINITY,
    -INFINITY,
    0.0,
    -0.5,
    2.5,
    3.0,
    25.0,
    140.0,
    300.0,
    412.25,
    3e9,
]
WEIGHTS = [None, 179.1, 180.4, 181.3, 182.0, 1818.5]
LABELS = [
    None,
    "",
    "Lunch",
    "lunch",
    "Lunch ",
    "Tea, late",
    'The "big" one',
    "夜食",
    "ｚ",
    "🙂",
]
NOTES = [
    None,
    "",
    "a, b",
    'said "fine"',
    "two\nlines",
    "two\r\n\r\nlines",
    " ",
    "é" * 6000,
]

PANELS = ["LIPID PANEL", "Lipid Panel", "URINALYSIS, ROUTINE", "Uncategorized", ""]
TEST_NAMES = [
    *(
        "GLUCOSE",
        "Glucose",
        "GLUCOSE ",
        "GLUCSE",
        "GLUCOSEE",
        "GLUCOSEEE",
        "GLUKOSE",
        "LDL-C",
    ),
    *(
        "MCH",
        "MCHC",
        "SODIUM",
        "β-CAROTÈNE",
        "Β CAROTÈNE",
        "ｚｉｎｃ",
        "🙂 TEST",
        "***",
        "---",
    ),
]
HEADER_LINES = [
    "LIPID PANEL",
    " Urinalysis\r",
    "archive",
    "ZINC",
    "ınsulın",
    "MMR " + "x" * 260,
]
OTHER_LINES = [
    *(
        "",
        " ",
        "Report status: final",
        "See HTTP link 5 Reference Range: 1-2",
        "Page 1 of many",
    ),
    *("A 1 Reference Range: 1-2 Reference Range: 3-4", "sodium 1 reference range: 1-2"),
    *(
        "Value:",
        "Value: 142 H",
        f"Value:{NO_BREAK}7.L",
        "Value: NORMAL",
        "Value: <5",
        "Value: H",
    ),
    *("Value: 1,250", " value: 3", "Reference Range:", "Value 5 Reference Range: 1-2"),
]
RESULT_NAMES = [
    "GLUCOSE",
    "SODIUM",
    "LDL-C",
    "PH",
    "INSULIN",
    "FREE  T4\tINDEX",
    "",
    "N" * 256,
]
RESULT_TEXTS = [
    *(
        "95",
        "131 H",
        "3.10L",
        f"007.50{NO_BREAK}H",
        "0",
        "0.0",
        "100",
        "5.",
        "1.2.5",
        ".5",
    ),
    *(
        "<0.5",
        "1,250",
        "0.00001",
        "12345678",
        "NORMAL",
        "NEGATIVE",
        "H",
        "clear",
        "1+",
        "Ⅷ",
        "É",
    ),
    *("X" * 19, "X" * 20, "5 h", ""),
]
RANGE_TEXTS = [
    *(
        "70-100 mg/dL",
        f"0.40 -{WIDE_SPACE}4.50 mIU/L",
        "> OR = 40 ng/dL",
        ">=60",
        "<5.7 %",
        "<= 3",
    ),
    *(
        "< OR = 18.4 uIU/mL",
        "4,000-11,000 cells/uL",
        "10-40 IU/L",
        "0.2–1.6 pg/mL",
        "<2 or >9 pg",
    ),
    *("NEGATIVE", "", "-3--1", "1.-2.", "r" * 501),
]
REPORT_NAMES = [
    *("labs_3_1_2025.pdf", "labs_03_01_25_copy.pdf", "_3_1_2025.pdf", "x_3_4_50.pdf"),
    *("x_1_1_0.pdf", "x_2_30_2025.pdf", "x_3_1_10000.pdf", "x_3_1_100.pdf"),
    *("x_3_1_2025 (1).pdf", "x_3_1_25.5.pdf"),
    *(
        "x_3_+1_2025.pdf",
        "a_3_2_2025/scan.pdf",
        "x_3_2_2025.PDF",
        "x_3_2_2025",
        "🙂.pdf",
        "ｚ.pdf",
    ),
]
TIMESTAMPS = [
    datetime(2025, 3, day, hour, 30) for day in (1, 2, 9, 20) for hour in (2, 23)
]
STORED_DATES = [
    date(2025, 2, 20) + timedelta(days) for days in (*range(25), *range(110, 150))
]
PRESETS = [
    "Last 7 Days",
    "Last 30 Days",
    "Last 90 Days",
    "All Time",
    "Custom",
    "all time",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    daily_tables = (*schemas.DAILY_TABLES, schemas.NUTRITION_DAILY_OLD)
    return {
        **{feed.entries.name: _generate_entries(rng, feed) for feed in FEEDS},
        **{table.name: _days(rng, table) for table in daily_tables},
        "export_files": _generate_exports(rng),
        "report_files": _generate_report_files(rng),
        "report_pages": _generate_report_pages(rng),
        "lab_results": _generate_lab_results(rng),
        "view_requests": _generate_requests(rng),
    }


def _generate_cell(rng: random.Random, feed: Feed, column: str) -> str | None:
    if column == "time_text":
        return rng.choice(VALID_TIMES * 3 + INVALID_TIMES)
    if column in feed.amounts:
        return rng.choice(list(NUMBER_TEXTS))
    return rng.choice(NOTES if column == "note" else LABELS)


def _generate_entries(rng: random.Random, feed: Feed) -> list[dict]:
    rows = []
    for entry_id in range(300):
        row = {
            name: _generate_cell(rng, feed, name) for name in (*feed.headers, "note")
        }
        if feed is not schemas.WORKOUTS:
            row |= {name: rng.choice(NUMERIC_VALUES) for name in feed.amounts}
        metadata = {
            "subject_id": rng.choice(SUBJECTS),
            "received_at": rng.choice(TIMESTAMPS),
        }
        rows += [{"entry_id": entry_id, **metadata, **row}] * rng.choice(
            [1, 1, 1, 2, 3]
        )
    undated_entry = {
        "entry_id": 1000,
        "subject_id": 10,
        "received_at": datetime(2025, 6, 1),
    }
    return [
        *rows,
        undated_entry,
        *(_build_weigh_ins_with_kilogram_day() if feed is schemas.WEIGH_INS else []),
    ]


def _build_weigh_ins_with_kilogram_day() -> list[dict]:
    metadata = {"subject_id": 11, "received_at": datetime(2025, 3, 4)}
    return [
        {
            "entry_id": 2000 + day,
            **metadata,
            "time_text": f"3/{day}/2025",
            "weight_lb": weight,
        }
        for day, weight in enumerate([180.0, 82.0, 181.0], start=1)
    ]


def _generate_csv(rng: random.Random, feed: Feed) -> str:
    def format_cell(cell: str | None) -> str:
        cell = cell or ""
        needs_quotes = (
            any(character in cell for character in ",\n") or rng.random() < 0.1
        )
        return '"' + cell.replace('"', '""') + '"' if needs_quotes else cell

    extra_columns = [("note", header) for header in (feed.note_header, "Calories", "")]
    columns = [*feed.headers.items(), *extra_columns]
    rng.shuffle(columns)
    if rng.random() < 0.15:
        columns = columns[2:]
    records = [[header for _, header in columns]]
    for _ in range(rng.choice([0, 1, 6, 12])):
        cells = [_generate_cell(rng, feed, name) for name, _ in columns]
        records += [rng.choice([cells] * 6 + [cells[:-3], [], [" "]])] * rng.choice(
            [1, 1, 2]
        )
    line_ending = rng.choice(["\n", "\r\n"])
    text = line_ending.join(",".join(map(format_cell, record)) for record in records)
    suffix = rng.choice(
        [""] * 8 + [line_ending] * 8 + ['\n"open, ""quote', "\n" + "," * len(columns)]
    )
    prefix = rng.choice(["", "", BOM, line_ending, BOM + line_ending])
    return prefix + rng.choice([text + suffix] * 12 + [""])


def _generate_exports(rng: random.Random) -> list[dict]:
    file_names = [
        "a.csv",
        "B.csv",
        "my export (1).csv",
        "ｚ.csv",
        "🙂.csv",
        "c.CSV",
        "d.csv.bak",
    ]
    files = [
        {
            "subject_id": subject,
            "source": feed.source,
            "file_name": name,
            "modified_at": rng.choice(TIMESTAMPS[:3]),
            "content": _generate_csv(rng, feed),
        }
        for subject in range(1, 13)
        for feed in FEEDS
        for name in rng.sample(file_names, rng.choice([1, 3, 6]))
    ]
    unknown_source_file = {**files[0], "subject_id": 13, "source": "photos"}
    return [
        {"file_id": file_id, **file}
        for file_id, file in enumerate([*files, unknown_source_file])
    ]


def _generate_page(rng: random.Random) -> str:
    def generate_line() -> str:
        sep = rng.choice([" ", " ", "\t", NO_BREAK, ""])
        name_and_value = f"{rng.choice(RESULT_NAMES)} {rng.choice(RESULT_TEXTS)}"
        result_line = f"{sep}{name_and_value}{sep}Reference Range:{sep}{rng.choice(RANGE_TEXTS)}{sep}"
        return rng.choice(
            [result_line] * 7 + [rng.choice(OTHER_LINES)] * 3 + HEADER_LINES[:1]
        )

    lines = [generate_line() for _ in range(rng.choice([0, 2, 9]))]
    line_ending = rng.choice(["\n", "\r\n"])
    return line_ending.join(lines + rng.sample(HEADER_LINES, rng.choice([0, 0, 1])))


def _generate_report_keys(rng: random.Random) -> list[dict]:
    return [
        {"subject_id": subject, "path": f"lab_reports/{name}"}
        for subject in (1, 2, 3, 14)
        for name in rng.sample(REPORT_NAMES, 12)
    ]


def _generate_report_files(rng: random.Random) -> list[dict]:
    def generate_content() -> bytes | None:
        valid_utf8 = "\f".join(_generate_page(rng) for _ in range(4)).encode()
        invalid_utf8 = [
            valid_utf8 + b"\xff",
            b"\xed\xa0\x80" + valid_utf8,
            b"\xc0\xaf",
            valid_utf8 + b"\xe2\x82",
        ]
        return rng.choice([valid_utf8] * 18 + [None, b"", *invalid_utf8])

    return [
        {
            **report_key,
            "modified_at": rng.choice(TIMESTAMPS),
            "content": generate_content(),
        }
        for report_key in _generate_report_keys(rng)
    ]


def _generate_report_pages(rng: random.Random) -> list[dict]:
    return [
        {
            **report_key,
            "page_no": page_no,
            "modified_at": rng.choice(TIMESTAMPS[:4]),
            "text": rng.choice([_generate_page(rng)] * 6 + [None]),
        }
        for report_key in _generate_report_keys(rng)
        for page_no in rng.sample(
            [1, 2, 3, 10, 255, 256, 600, 9000], rng.choice([1, 3, 6])
        )
    ]


def _days(rng: random.Random, table: Table) -> list[dict]:
    def generate_value(column: str, subject: int) -> float | int | None:
        if column == "weight_lb":
            return 180.0 if subject == 2 else rng.choice(WEIGHTS)
        if table.schema[column].dataType == schemas.INT:
            return (
                None
                if subject == 3
                else rng.choice([None, 0, 499, 500, 1801, 5000, 5001])
            )
        return rng.choice([None, 0.0, -0.04, 18.5, 20.15, 24.95, 25.0, 30.0])

    day_counts = {1: 58, 2: 30, 3: 30, 4: 50, 5: 2, 6: rng.choice([0, 1])}
    return [
        {
            "subject_id": subject,
            "date": day,
            "created_at": rng.choice([None, *TIMESTAMPS]),
        }
        | {column: generate_value(column, subject) for column in table.columns[2:-1]}
        for subject, n_days in day_counts.items()
        for day in rng.sample(STORED_DATES, n_days)
    ]


def _generate_lab_results(rng: random.Random) -> list[dict]:
    dates = [date(1950, 3, 4), *STORED_DATES[9::8], date(2025, 3, 2), date(2026, 1, 1)]
    keys = {tuple(map(rng.choice, (SUBJECTS, dates, TEST_NAMES))) for _ in range(400)}
    return [
        {
            "id": 3 * index,
            **dict(zip(schemas.LAB_KEY, key)),
            "panel_name": rng.choice(PANELS),
            "result_value": rng.choice(
                [None, 0.0, 1e-5, 70.0, 95.0, 100.0, 12345678.0]
            ),
            "result_text": rng.choice([None, "", "95.0", "NEGATIVE"]),
            "result_flag": rng.choice([None, "", "H", "L", "h"]),
            "result_unit": rng.choice([None, "", "mg/dL"]),
            "reference_range_text": rng.choice([None, *RANGE_TEXTS]),
            "reference_range_low": rng.choice([None, 70.0, 120.0]),
            "reference_range_high": rng.choice([None, 100.0]),
            "is_abnormal": rng.choice([None, True, False, False]),
            "notes": rng.choice(NOTES),
            "lab_name": rng.choice([None, "", "Example Lab"]),
            "created_at": rng.choice([None, *TIMESTAMPS]),
        }
        for index, key in enumerate(sorted(keys))
    ]


def _generate_requests(rng: random.Random) -> list[dict]:
    def generate_filter(names: list[str]) -> list[str | None] | None:
        sampled_names = rng.choices([*names, None, "no such name"], k=4)
        return rng.choice([None, None, [], [None], sampled_names, sampled_names])

    return [
        {
            "request_id": request_id,
            "subject_id": rng.choice([1] * 6 + SUBJECTS),
            "requested_at": rng.choice(TIMESTAMPS),
            "preset": rng.choice(PRESETS),
            "start_date": rng.choice([None, date(1900, 1, 1), *STORED_DATES[::9]]),
            "end_date": rng.choice([None, date(9999, 12, 31), *STORED_DATES[::9]]),
            "panels": generate_filter(PANELS),
            "tests": generate_filter(TEST_NAMES),
        }
        for request_id in range(160)
    ]
