"""Generate a synthetic dataset with far more data quality issues than real data.

Every column is sampled from a pool of edge cases, so nulls, padding, duplicates, ties and unmatched
keys occur in all combinations. The data is skewed, with about half of it in cohort 1.
"""

from __future__ import annotations

import csv
import io
import math
from datetime import timedelta
from pathlib import Path
from random import Random

from tests.support.builders import (
    Grid,
    make_sheet_tables,
    store,
    make_upload,
    utc,
    workbook,
)

COHORTS = [1, 1, 1, 1, 1, 1, 2, 3, 4, 5, 6, 1007]
IDS = [f"0{n}" for n in range(10001, 10013)]
DIRTY_IDS = [
    None,
    "",
    " ",
    "-",
    "010001.0",
    "\t010002\xa0",
    "123",
    "21CS001",
    "Semester 4",
    "Reg No",
]
CODES = ["CS101", "CS102", "MA201", "PH301", "EE401", "ZZ999"]
DIRTY_CODES = [None, "", " cs101 ", "CS 102", "MA21", "Subject", "X" * 30]
GRADES = ["O", "A+", "A", "B+", "B", "C", "S", "pass"]
DIRTY_GRADES = [
    "U",
    "RA",
    " ab",
    "a+\xa0",
    "A +",
    "\u2003b",
    "-",
    "n/a",
    "78",
    "",
    " ",
    None,
]
NUMBERS = [
    "7",
    "7.50",
    "7.5",
    "6.99",
    "8.25",
    "5.1",
    " 9.0\n",
    "1e1",
    "+.5",
    "5.",
    "0",
    "3",
]
DIRTY_NUMBERS = [None, "", " ", "NaN", "7f", "7,5", "-1", "11", "3+1", "1e12", "IV"]
RESULTS = [
    "PASS",
    "PASS",
    " pass",
    "Reappear",
    "ABSENT",
    "FAIL",
    "f",
    "withheld ",
    "",
    None,
]
GENDERS = ["M", "f", " Boy", "GIRLS\xa0", "female", "x", "", None]
COMMUNITIES = [
    "BC",
    "m.b.c",
    "MBC/DNC",
    "SCA",
    "SCA (x)",
    "General",
    "others",
    "Other",
    "Christian",
    "OBC",
    "D  N C",
    ". .",
    ".",
    "",
    None,
]
ID_HEADERS = [
    "Register Number",
    " REGISTER\xa0NUMBER",
    "Reg. No",
    "regno",
    "Roll No",
    "Regular",
]
SUBJECT_HEADERS = [
    "CS101 (4)",
    "cs101(4)",
    "MA201\n( 1.5 )",
    "PH301 (1.5.0)",
    "EE401 [3]",
]
OTHER_HEADERS = [
    "GPA",
    "CGPA",
    "Overall CGPA",
    "Sem  GPA",
    "Result",
    "Final result",
    "No of\narrears",
    "Subjects reappear",
    "Name",
    " ",
    None,
]
SHEET_NAMES = [
    "Sem 4",
    "SEMESTER\xa08",
    "sem2 Arrears",
    "Sem-4",
    "Re-exam Sem 3",
    "Sem 99999999999",
    "A&B <5>",
    'Names, "old"',
]


class DirtyDataGenerator(Random):
    """Seeded random generator for dirty test tables."""

    def mostly(self, common_values: list, edge_cases: list):
        return self.choice(common_values if self.random() < 0.75 else edge_cases)

    def instant(self):
        """Sample from a small set of timestamps near month ends, year ends and DST transitions."""
        start = self.choice(
            [utc(2022, 12, 31, 23), utc(2023, 3, 8), utc(2024, 10, 31, 23)]
        )
        return start + timedelta(hours=self.choice([0, 1, 72, 73, 168, 169]))

    def cell_under(self, header: str | None) -> str | None:
        if header in ID_HEADERS:
            return self.mostly(IDS, DIRTY_IDS)
        if header in SUBJECT_HEADERS:
            return self.mostly(GRADES, DIRTY_GRADES)
        if "esult" in (header or ""):
            return self.choice(RESULTS)
        return self.mostly(NUMBERS, DIRTY_NUMBERS)

    def tabular_sheet(self) -> Grid:
        headers = [
            self.mostly(ID_HEADERS[:1], ID_HEADERS),
            *self.choices(SUBJECT_HEADERS, k=self.randrange(4)),
            *self.choices(OTHER_HEADERS, k=self.randrange(6)),
        ]
        self.shuffle(headers)
        return [
            headers,
            *([*map(self.cell_under, headers)] for _ in range(self.randrange(7))),
        ]

    def vertical_sheet(self) -> Grid:
        semesters = ["4", "8", "8.0", " 8.9", "2"], [
            "V",
            "Semester",
            "",
            None,
            "5f",
            "1e10",
            "-1",
        ]
        pools = (semesters, (CODES, DIRTY_CODES), (GRADES, DIRTY_GRADES))
        rows = [
            [self.mostly(*pool) for pool in pools] for _ in range(self.randrange(8))
        ]
        student_header = [
            [self.choice([None, " "]), self.mostly(IDS, DIRTY_IDS)],
            [" ", 'Name, "N" é'],
        ]
        return [*student_header, *rows, [None, " ", None, "a note"]]

    def sheet(self) -> Grid:
        return self.choices(
            [self.tabular_sheet, self.vertical_sheet, list], [12, 7, 1]
        )[0]()

    def lookup_sheet(self, columns: dict[tuple, tuple[list, list]]) -> Grid:
        column_order = self.mostly(
            [list(columns)], [self.sample(list(columns), len(columns))]
        )
        rows = (
            [self.mostly(*columns[aliases]) for aliases in column_order]
            for _ in range(self.randrange(12))
        )
        return [[self.mostly(aliases[:2], aliases) for aliases in column_order], *rows]

    def workbook(self, kind: str) -> bytes | None:
        if kind == "results":
            sheets = {name: self.sheet() for name in self.sample(SHEET_NAMES, 5)}
        elif kind == "catalog":
            columns = {
                ("Subject Code", "code", "Paper"): (CODES, DIRTY_CODES),
                ("Course name", "Subject\nName", None): (
                    ["Optics", " Logic, II "],
                    [None, " "],
                ),
                ("Credits", "credit points", None): (
                    ["4", "1.5", "3.0"],
                    ["0", *DIRTY_NUMBERS[:6]],
                ),
                ("Sem", "Semester", None): (["8", "4", "8.5"], DIRTY_NUMBERS),
            }
            sheets = {
                "List": self.lookup_sheet(columns),
                "Old": self.lookup_sheet(columns),
            }
        else:
            columns = {
                ("Register No", " Regd.", "Reg No", "Student"): (IDS, DIRTY_IDS),
                ("Gender", "SEX"): (GENDERS, GENDERS),
                ("Community", "Caste", "Category", None): (COMMUNITIES, COMMUNITIES),
            }
            sheets = {"Students": self.lookup_sheet(columns)}
        if self.random() < 0.1:
            sheets[self.choice(list(sheets))] = self.choice([None, "<row><c>"])
        content = workbook(sheets)
        return (
            content
            if self.random() < 0.85
            else self.choice([None, b"", b"junk", content[:200]])
        )

    def csv_text(self) -> str | None:
        columns = {
            "register_no": (IDS, DIRTY_IDS),
            "gender": (GENDERS, GENDERS),
            "cgpa": (NUMBERS, DIRTY_NUMBERS),
            "all_clear": (["1", "0", "1.0", "1.9"], DIRTY_NUMBERS),
            "community": (COMMUNITIES, ['"OC"', "BC,\r\nsee file", 'a"b']),
            "total_subjects_passed": (NUMBERS, DIRTY_NUMBERS),
        }
        header = self.sample(list(columns), self.mostly([6], [5]))
        buffer = io.StringIO(self.choice(["", "\N{BOM}"]))
        buffer.seek(0, io.SEEK_END)
        writer = csv.writer(buffer, lineterminator=self.choice(["\n", "\r\n"]))
        writer.writerow(header)
        for _ in range(self.randrange(15)):
            record = [*(self.mostly(*columns[name]) for name in header), "extra"]
            writer.writerow(record[: self.mostly([6], [0, 1, 3, 7])])
        return self.mostly([buffer.getvalue()], [buffer.getvalue().rstrip(), None, ""])

    def entry(self) -> dict:
        return {
            "cohort_id": self.choice(COHORTS),
            "register_no": self.mostly(IDS, [f"0{n}" for n in range(10013, 10060)]),
            "semester": self.mostly([1, 2, 4, 8], [None, -1, 0, 10]),
            "subject_code": self.mostly(CODES[:4], [*CODES, None, None, "cs101"]),
            "credit": self.mostly([4.0, 1.5], [None, 0.0, -1.0, math.nan, math.inf]),
            "grade": self.mostly(GRADES, DIRTY_GRADES),
            "gpa": self.mostly(NUMBERS, DIRTY_NUMBERS),
            "cgpa": self.mostly(NUMBERS, DIRTY_NUMBERS),
            "is_arrear": self.mostly(["N"], ["Y"]),
            "exam_session": self.mostly(["Nov-Dec 2023"], ["Apr-May 2024", None]),
            "published_at": self.mostly([self.instant()], [None]),
            "received_at": self.instant(),
        }

    def about_student(self, **pools: list) -> dict:
        return {
            "cohort_id": self.choice([*COHORTS[:-2], 9]),
            "register_no": self.mostly(IDS, DIRTY_IDS),
            "received_at": self.instant(),
            **{name: self.choice(pool) for name, pool in pools.items()},
        }

    def catalog_line(self) -> dict:
        return {
            "subject_code": self.mostly(CODES[:-1], [None, " ", " cs101 ", "X" * 29]),
            "subject_name": self.choice([" Optics", "", None]),
            "credit": self.mostly(["4", "1.5", "3.0\t"], ["0", *DIRTY_NUMBERS[:6]]),
            "semester": self.mostly(["8", "4", "8.5"], DIRTY_NUMBERS),
        }

    def store(self, data_dir: Path) -> str:
        """Generate all tables and write them to ``data_dir``."""
        cohort_columns = (
            "cohort_id",
            "college_code",
            "programme",
            "current_semester",
            "total_semesters",
            "semester_numbers",
        )
        cohorts = [
            (1, "K1", "Computing", 8, 0, None),
            (2, "K1", None, 4, None, [4, None, 2, 2]),
            (3, None, "Computing", 0, 12, []),
            (4, "K2", "Optics", None, None, [None]),
            (5, "Unknown", "Optics", -1, -3, None),
        ]
        sheets = [
            {
                "cohort_id": self.choice(COHORTS),
                "sheet_name": self.choice(SHEET_NAMES),
                "read_error": "bad checksum" if self.random() < 0.05 else None,
                "grid": self.sheet(),
            }
            for _ in range(200)
        ]
        upload_kinds = self.choices(["results", "catalog", "biodata"], [4, 3, 3], k=160)
        declared_results = [
            self.about_student(semester=[1, 2, 4, 8, None], raw_result=RESULTS)
            for _ in range(200)
        ]
        return store(
            data_dir,
            **make_sheet_tables(sheets),
            cohorts=[
                dict(zip(cohort_columns, cohort, strict=True)) for cohort in cohorts
            ],
            workbook_files=[
                make_upload(
                    kind, self.workbook(kind), self.randrange(1, 20), self.choice("aab")
                )
                for kind in upload_kinds
            ],
            mark_entries=[self.entry() for _ in range(1500)],
            declared_results=declared_results + declared_results[:20],
            biodata=[
                self.about_student(gender=GENDERS, community=COMMUNITIES)
                for _ in range(120)
            ],
            subject_catalog=[self.catalog_line() for _ in range(30)],
            overall_exports=[{"csv_text": self.csv_text()} for _ in range(40)],
        )
