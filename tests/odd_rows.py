"""Source tables sampled from a few edge-case values to produce many nulls, ties and boundary cases.

All names and text, including the malformed values, are synthetic test data.
"""

from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from tests.builders import (
    BUDGET_HEADERS,
    RawCellXml,
    at,
    workbook,
    write_sources,
    make_zip,
)

DAYS = [
    None,
    *map(
        date.fromisoformat,
        "2019-12-29 2019-12-30 2020-01-01 2020-12-06 2020-12-07 2020-12-31 2021-01-01 2021-01-24 "
        "2021-01-25 2021-01-31 2021-02-01 2021-02-03 2021-02-04 2021-02-07 2021-02-08 "
        "2021-04-04 2021-04-05".split(),
    ),
]
TIMESTAMPS = [
    None,
    *map(
        at,
        "2020-08-31T23:59:59 2020-12-31T23:00 2021-01-28T12:59:59.999999 2021-02-02T23:59:59 "
        "2021-02-03T00:00 2021-02-03T14:00 2021-02-03T14:00:01 2021-02-04T00:05 "
        "2021-02-04T12:59:59 2021-02-04T13:00 2021-02-04T13:35 2021-02-04T14:05".split(),
    ),
]
DELAYS = [0, 0, 0, 0, -0.5, 1, 3900, 3901, 86_700, 90_000, 90_000.5, 500_000, -900_000]
BRANDS = [
    *(
        None,
        "",
        " ",
        "ROSA",
        "ROSO",
        "rosa ",
        "Straße",
        "STRASSE",
        "Añil real",
        "Añil real",
    ),
    *(
        "FLORAL",
        "FLORA",
        "FLORALE",
        "FLORALES",
        "GLORALES",
        "\tFLORAL",
        "ROSA 🌹1",
        "ROSA 🌷1",
    ),
]
FARMS = [None, "La Loma", "La Loma ", "la loma", "El Ñandú"]
REMARKS = [
    None,
    "",
    "NULL",
    " 007 ",
    'a;"b"\\',
    "two\nlines",
    "cr\r\nlf\r",
    "#🌹",
    "x" * 5000,
]
DATE_TEXTS = [
    *(
        None,
        "",
        "  ",
        "2021-02-04",
        " 2021-02-04 ",
        "2021-02-04T06:30:00",
        "2021-2-4",
        "2021",
    ),
    *(
        "2021-02-04 23:59:59.997",
        "2021-02-30",
        "2021-02-04 24:00:00",
        "04/02/2021",
        "2021-02-04\n",
    ),
]
NUMBER_CELLS = [
    *(None, 7, -3, 2.5, 2.345, "1.2E+3", " 12 ", "3.0", "n/a", 2**63, True),
    RawCellXml('t="e"><v>#REF!</v>'),
    RawCellXml("><f>2*11</f><v>22</v>"),
]
DATE_CELLS = [
    None,
    date(2021, 1, 25),
    date(2021, 2, 3),
    44200.75,
    "2020-12-31",
    "44200",
    "soon",
]
UNMATCHED_FILES = ["~$ppt_1.xlsx", "PPT_1.xlsx", "a/ppt_.xlsx"]
BULK_WITH_LF = b'h\n2021;1; A ;;NULL;3.0;1.005;"a;""b""\r\n\\"\n\n1;2;3\n;;;;;;;'
BULK_WITH_CRLF = b'h\r\n1;2;"x\r\ny";4;;1e3;;\r\n\r\n1;S2;;;;;;\r\n1;;;;;;;;\r\n'


def write_edge_case_sources(folder: Path, seed: int = 0) -> str:
    """Write all source tables. The output is deterministic for a given seed."""
    rng = Random(seed)
    ids = [None, 1, 2, 3, 4, 99]
    amounts = [None, 0, 5, 5, 40, -30]

    def generate_rows(count: int, **choices: list) -> list[dict]:
        return [
            {name: rng.choice(pool) for name, pool in choices.items()}
            for _ in range(count)
        ]

    def add_ids(id_column: str, rows: list[dict]) -> list[dict]:
        return [{id_column: row_id, **row} for row_id, row in enumerate(rows, start=1)]

    def add_duplicates(rows: list) -> list:
        return rows + rng.choices(rows, k=len(rows) // 5)

    movements = generate_rows(
        500,
        movement_type_id=["EP"] * 6 + ["RI", "AP", "SV", "ep", "EP ", None],
        movement_kind=["IN", "IN", None],
        work_date=DAYS,
        system_ts=TIMESTAMPS,
        postharvest_id=[1, None],
        block_id=ids,
        farm_id=ids,
        variety_id=[*ids, 70_000],
        grade_id=[1, 2, None],
        cut_type=["", "corto", "Corto", None],
        brand=BRANDS,
        stems=amounts,
    )
    for row in movements:
        delay = timedelta(seconds=rng.choice(DELAYS))
        row["arrived_ts"] = (row["system_ts"] or at("2020-09-01")) + delay

    budget_choices = {
        "iso_year": [None, 21, 2020, 2021, 2021, 2032],
        "iso_week": [None, 1, 4, 5, 53],
        "month_id": [None, 7],
        "farm": FARMS,
        "product": [None, "ROSES"],
        "stems": amounts,
        "amount": [None, Decimal("0.00"), Decimal("-1.10")],
        "remark": REMARKS,
    }
    staging_rows = generate_rows(
        120,
        **budget_choices,
        projected_date=[None, date(1990, 1, 1), date(1990, 1, 1), date(2021, 2, 4)],
        origin=[None, "Usuario", "Usuario", "usuario", "Sistema"],
        run_date=DAYS,
    )
    estimates = generate_rows(
        300,
        production_date=DAYS,
        **dict.fromkeys(
            ["estimate", "estimate_1", "estimate_2", "projection"], amounts
        ),
        grade_id=[1, None],
        variety_id=ids,
        farm_id=ids,
        domestic_pct=[None, *map(Decimal, ["0", "1", "0.3333", "-0.1", "14.75"])],
    )
    varieties = generate_rows(
        30,
        variety=[None, "Alba", "Alba"],
        product_id=[*ids, 5, 6, 7],
        color_id=ids,
        color_group_id=ids,
        active=[None, True, False],
        tinted=[None, True, False],
        owner_date=[None, date(2018, 12, 31), date(2019, 1, 1)],
    )
    geography = generate_rows(22, block_id=[*ids, 5, 6, 7, 8], farm_id=[*ids, 5, 6, 7])
    names = [
        "ROSES SPRAY",
        "ROSES SPRAY ",
        None,
        "PLANTA MADRE ENRAIZAMIENTO",
        "ENRAIZAMIENTO",
    ]
    return write_sources(
        folder,
        movements=add_duplicates(add_ids("movement_id", movements)),
        daily_estimates=add_duplicates(estimates),
        budget_staging=add_duplicates(staging_rows),
        budget_results=add_duplicates(
            generate_rows(150, **budget_choices, projected_date=DATE_TEXTS)
        ),
        farms=[
            (1, "La Loma", 1),
            (2, "La Loma", 2),
            (3, None, 77),
            (4, "El Ñandú", None),
        ],
        geography=add_ids("geo_id", geography),
        varieties=[*add_ids("variety_id", varieties), {"variety_id": 70_000}],
        products=[
            (n, name, "rosa", n % 5 or None)
            for n, name in enumerate([*names, "A", "B"], 1)
        ],
        product_masters=[
            (1, "POTTED", "", "", 1),
            (2, "POTTED PROPAG", "", "", 9),
            (3, None),
        ],
        code_lists=_code_lists(),
        week_calendar=_calendar(),
        drop_files=_deliveries(rng),
    )


def _code_lists() -> list[tuple]:
    code_lists = {
        "company": [(1, "A"), (1, "A"), (2, None)],
        "product_type": [(1, "FLOR"), (1, "FLOWER")],
        "color": [
            (1, "RED"),
            (1, "WHITE"),
            (2, "red"),
            (3, "RED"),
            (3, "RED"),
            (4, None),
        ],
        "color_group": [(1, "WARM"), (2, "PALE"), (2, "PALE"), (2, "SOFT")],
        "product_code": [(1, "RS"), (2, "R2"), (2, "R3"), (99, "GONE"), (99, "GONE")],
        "product_group": [(1, "G1"), (4, "G4"), (4, "G5")],
        "brand": [(3, "ROSA"), (9, "ROSA"), (5, "UNUSED"), (5, "FLORAL"), (7, "")],
        "cut_type": [(2, None), (2, None)],
    }
    return [(name, *entry) for name, entries in code_lists.items() for entry in entries]


def _calendar() -> list[tuple]:
    """Build a calendar with two-month weeks, a missing Thursday, a null month and a wrong week end."""
    rows = []
    for day in (date(2019, 12, 1) + timedelta(days=n) for n in range(520)):
        year, week, weekday = day.isocalendar()
        start, middle, end = (day + timedelta(days=n - weekday) for n in (1, 4, 7))
        month = None if day == date(2021, 1, 28) else day.month
        end += timedelta(days=day == date(2021, 2, 1))
        rows.append((day, "FARM", start - timedelta(days=1), day, end, year, 1, week))
        if day != date(2020, 1, 2):
            rows.append((day, "ISO", start, middle, end, year, month, week))
    return rows


def _deliveries(rng: Random) -> list[tuple]:
    key_choices = [[2021, "2021", 2020.0, None], [1, 5, 53, " 5 ", "S5"], FARMS]
    texts = [None, "ROSES", 12.50, *REMARKS[1:-1]]
    feeds = {
        "planning/ppt_": dict(
            zip(BUDGET_HEADERS, [*key_choices, *[NUMBER_CELLS] * 4, texts])
        ),
        "planning/cor_": dict(zip(["IYEAR", "IDWEEK", "FINCA"], key_choices))
        | {"TALLOS": NUMBER_CELLS, "APROBADO": [None, True, False, "TRUE", "si"]},
        "planning/nof_": dict(zip(["IDYEAR", "IDWEEK", "FINCA"], key_choices))
        | {
            "CAUSA-DAÑO": texts,
            "Obs": texts,
            "obs": [1, 2],
            "Obs 2": [True],
            "a.`b": [0.5],
        },
        "reports/TENSIOMETRIA": {
            "Fecha": DATE_CELLS,
            "Finca": FARMS,
            "Lectura kPa": NUMBER_CELLS,
        },
    }
    length_columns = {
        "Fecha": DATE_CELLS[1:3],
        "Finca": FARMS,
        "Tamaño cm": [None, 50, 60.5],
        "Vacía": [None],
    }

    def build_sheet(columns: dict[str, list]) -> list[list]:
        headers = rng.sample(list(columns), len(columns) - (rng.random() < 0.3))
        headers += [headers[0], None]
        body = [[rng.choice(columns.get(h, texts)) for h in headers] for _ in range(6)]
        return [
            headers,
            *body[:3],
            [],
            body[0],
            *body[3:],
            [None] * len(headers) + ["stray"],
        ]

    def build_workbook(columns: dict[str, list]) -> bytes:
        extra_sheets = (
            {"Anexo": [["title"], [], *build_sheet(columns)]}
            if rng.random() < 0.5
            else {}
        )
        return workbook(
            {**extra_sheets, "Base": build_sheet(columns)}, date1904=rng.random() < 0.5
        )

    files = [
        (f"{prefix}{name}.xlsx", build_workbook(columns))
        for prefix, columns in feeds.items()
        for name in ("1", "1", "1", "2", "año 3", "50%+[x]:y")
    ]
    files += [
        (
            "planning/_cor_nof_both.xlsx",
            build_workbook(feeds["planning/cor_"] | feeds["planning/nof_"]),
        ),
        ("planning/ppt_cor_one.xlsx", build_workbook(feeds["planning/ppt_"])),
        ("reports/metodo_1.xlsx", build_workbook(length_columns)),
        ("reports/metodo_2.xlsx", workbook({"Hoja1": [["Fecha"], [1]]})),
        ("planning/ppt_no_rows.xlsx", workbook({"Base": [BUDGET_HEADERS]})),
        ("planning/ppt_torn.xlsx", workbook({"Base": '<row r="1"><c>'})),
        ("planning/nof_no_book.xlsx", make_zip({"readme.txt": "hello"})),
        ("planning/cor_empty.xlsx", b""),
        *((f"planning/{name}", files[0][1]) for name in UNMATCHED_FILES),
        ("bulk/ts_budget_1.txt", BULK_WITH_LF),
        ("bulk/ts_budget_ñ +2.txt", BULK_WITH_CRLF),
        ("bulk/old/ts_budget_3.txt", b"h\n1;2;3;4;5;6;7;8\n"),
        ("bulk/ts_budget_4.txt", b""),
    ]
    mtimes = list(
        map(at, ["2020-03-01", "2020-06-01", "2020-09-01", "2021-02-03T10:00:00.25"])
    )
    deliveries = [(path, rng.choice(mtimes), content) for path, content in files]
    deliveries += deliveries[:24:4]
    rng.shuffle(deliveries)
    return [
        (delivery_id, *delivery)
        for delivery_id, delivery in enumerate(deliveries, start=1)
    ]
