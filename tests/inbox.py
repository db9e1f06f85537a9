"""A small inbox of synthetic export and report files, some of them deliberately malformed."""

import os
from datetime import UTC, datetime
from pathlib import Path

from healthspark.schemas import MEALS, WEIGH_INS, WORKOUTS, Feed

MEAL_CSV = """Date,Meal,Calories,Protein (g)
2025-03-01,Breakfast,400.25,20
2025-03-01,Dinner,900.25,
2025-03-02,,450,
not-a-date,Lunch,700,30
2025-03-04,Lunch,2000,80
"""
WORKOUT_CSV = """Activity Type,Date,Distance,Calories,Time,Steps
Running,2025-03-01 07:00:00,3.0,300,00:30:00,"5,200"
Cycling,2025-03-01 18:00:00,12.0,"1,000",01:00:00,--
Yoga,2025-03-03 09:00:00,--,150,00:45:00,--
"""
WEIGH_IN_CSV = """Time of Measurement,Weight(lb),BMI,Body Fat(%)
"March 1, 2025 6:30:00 AM",180,24.5,20
"March 1, 2025 10:15:00 PM",182,24.95,20
"March 2, 2025 7:00:00 AM",181,24.7,25
"March 4, 2025 7:00:00 AM",183,25.0,20
"March 5, 2025 7:00:00 AM",181,24.7,26
"""
REPORT_TEXT = f"""COMPREHENSIVE METABOLIC PANEL\fGLUCOSE 109 H Reference Range: 68-102 mg/dL
{"N" * 256} 5 Reference Range: 1-9
URINALYSIS
GLUCOSE NEGATIVE Reference Range: NEGATIVE
KETONES NEGATIVE Reference Range: NEGATIVE
"""


def add_missing_headers(feed: Feed, csv_text: str) -> str:
    """Append any missing required headers, leaving records with fewer fields than the header."""
    header, body = csv_text.split("\n", 1)
    missing_headers = [
        name for name in feed.headers.values() if name not in header.split(",")
    ]
    return ",".join([header, *missing_headers]) + "\n" + body


def write_inbox_file(
    root: Path,
    source: str,
    subject: int,
    name: str,
    content: str | bytes,
    day: int = 10,
) -> None:
    path = root / source / f"subject_id={subject}" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    mtime = datetime(2025, 3, day, tzinfo=UTC).timestamp()
    os.utime(path, (mtime, mtime))


def write_inbox(root: Path) -> str:
    """Write files from every source for subject 1, and files to be rejected for subjects 2 to 4."""
    meals_csv = add_missing_headers(MEALS, MEAL_CSV)
    write_inbox_file(root, "meals", 1, "_my diary (1) 100%.csv", meals_csv)
    write_inbox_file(
        root, "meals", 1, "stale.csv", meals_csv.replace("2000", "9"), day=9
    )
    write_inbox_file(root, "meals", 1, "later.CSV", "not an export", day=11)
    write_inbox_file(
        root, "workouts", 1, "w.csv", add_missing_headers(WORKOUTS, WORKOUT_CSV)
    )
    write_inbox_file(
        root, "weigh_ins", 1, "s.csv", add_missing_headers(WEIGH_INS, WEIGH_IN_CSV)
    )
    write_inbox_file(root, "lab_reports", 1, "labs_3_4_2025.pdf", REPORT_TEXT)
    write_inbox_file(
        root, "lab_reports", 1, "scan.pdf", "SODIUM 140 Reference Range: 134-145", day=6
    )

    write_inbox_file(root, "meals", 2, "older.csv", meals_csv, day=9)
    write_inbox_file(root, "meals", 2, "empty.csv", "")
    write_inbox_file(root, "meals", 3, "no iron.csv", meals_csv.replace("Iron", "iron"))
    write_inbox_file(root, "meals", 4, "cut off.csv", meals_csv + '2025-03-05,"Lun')
    write_inbox_file(
        root, "lab_reports", 4, "broken.pdf", b"\xff" + REPORT_TEXT.encode()
    )
    (root / "meals" / "notes").mkdir()
    return str(root)
