"""A synthetic cohort covering every sheet layout, small enough to verify by hand."""

from __future__ import annotations

from tests.support.builders import grid, make_upload, workbook

CURRENT_SEMESTER = 5

RESULT_SHEETS = {
    "Sem 4": grid("""
        S.No,Register Number,CS401 (4),MA402 (3),GPA,CGPA,Result
        1,100001,A,B+,7.57,7.40,PASS
        2,100002,U,AB,0.00,6.10,REAPPEAR
        3,100003,B,b,6.00,6.50,PASS
        """),
    "SEMESTER 5": grid("""
        S.No,Register Number,CS501 (4),CS502 (1.5),GPA,CGPA,Result
        1,100001,O,S,10.00,7.00,PASS
        2,100002,A,-,8.00,,PASS
        3,100003,C,A +,5.00,6.99,FAIL
        ,Semester total,3,,,,
        """),
    "Sem 4 Arrear": grid("Reg. No,CS401 (4)\n100002,B\n100001,O"),
    "Namelist": grid("Register Number,Name\n100005,Student E"),
    "100004": grid("""
        100004
        Student D
        Semester,Subject,Grade
        5,cs501,a +
        5.0,CS502,B
        5,CS599,O
        4,CS401,C
        V,CS503,A
        5,,A
        5,CS504,
        """),
    "Blank": [],
}
CATALOG = grid("Code,Credit,Semester\nCS401,4,4\nCS501,4,5\nCS502,1.5,5")
BIODATA = grid("""
    Register Number,Gender,Community
    100001,F,BC
    100002,m,M.B.C
    100003,Boy,MBC/DNC
    100004,girl,General
    100001,Female,SC
    """)
WORKBOOKS = {
    "results": workbook(RESULT_SHEETS),
    "catalog": workbook({"Credits": CATALOG}),
    "biodata": workbook({"Students": BIODATA}),
}


def example_uploads(cohort_id: int = 1, **overrides: bytes | None) -> list[dict]:
    """Build the cohort's three uploads, optionally overriding file content by upload kind."""
    return [
        make_upload(kind, content, cohort_id)
        for kind, content in (WORKBOOKS | overrides).items()
    ]
