"""A full set of small test tables covering edge cases.

All rows are synthetic, including the malformed CSV and JSON.
"""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

from shelfmart import schemas
from shelfmart.schemas import SALE_FIELDS
from tests.rows import (
    HEADER,
    RECORD,
    catalog_body,
    make_fact,
    make_recordings,
    sale,
    volume_body,
    write_file,
)

# The emoji is outside the Basic Multilingual Plane, so code point and UTF-16 sort orders differ.
BOOKS_EMOJI, WIDE_LETTER = "\U0001f4da", "\uff21"
SPECIAL_CHARS_TEXT = ' "quoted", back\\slash\r\nnext\rline\n\n#end\\'

STAGED = [
    sale(3),
    sale(4),
    sale(5, processed=None, created_at=None),
    sale(6, processed=None, created_at=None),
    sale(2, title="\u00a0Dune Roads\t", category=None),
    sale(7, title="\u00a0Dune Roads\t", category=BOOKS_EMOJI, processed=True),
    sale(8, title="dune roads", category=WIDE_LETTER, ship_state="KA", profit=20),
    sale(9, title="", customer_id="", ship_city="", total_amount=0, profit=0),
    sale(10, title="NaN", purchase_date="2018-01-01T00:10:00+05:30", profit=999999),
    sale(
        11,
        title=" Unknown ",
        purchase_date="2025-12-31 23:59:59",
        total_amount=800,
        profit=1,
    ),
    sale(12, title=SPECIAL_CHARS_TEXT, customer_id="C2", category="None", quantity=3),
    sale(
        13,
        title="Third Try",
        purchase_date="2019-02-28",
        customer_id="C3",
        category="nan",
    ),
    sale(14, title="Too Late", ship_city=BOOKS_EMOJI * 100),
    sale(15, title="Bare", purchase_date="2023-02-29"),
    sale(16, title="Nowhere", purchase_date="2026-01-01"),
    sale(
        17,
        title="Odd Numbers",
        purchase_date="0001-01-01",
        quantity=0,
        item_price=-0.01,
    ),
    sale(18, title="x" * 501, purchase_date=" 2024-05-17", customer_id="c" * 51),
    sale(
        19, purchase_date="0000-01-01", total_amount=-5, profit=-5, category="c" * 101
    ),
    sale(20, purchase_date="2024-5-7", ship_city="c" * 101, ship_state="s" * 101),
    sale(21, **dict.fromkeys(SALE_FIELDS)),
    sale(2**62, **dict.fromkeys(SALE_FIELDS)),
    sale(-1, title="First of All", created_at=dt.datetime(2023, 1, 1)),
]

FILES = {
    "plain.csv": f"{HEADER}\n{RECORD}\n{RECORD}",
    "again.csv": f"{HEADER}\n{RECORD}\n{RECORD}",
    "empty.csv": "",
    "blank.csv": "\n\r\n",
    "header.csv": f"{HEADER}\n",
    "short.csv": "Title,Quantity\nA,1\nB\n",
    "ragged.csv": f"\n\n{HEADER}\r\n\r\n{RECORD},extra\r\n{RECORD}\r\nonly,two\r\n \r\n",
    "raw.csv": (
        'Till,Ship-State,Ship-City,Category_OLTP,"Profit (INR)",Total_Amount,Item Price,Quantity,'
        "Title,Customer ID,Purchase-date\n"
        '7,MH, Pune ,"A, B",1.005,2.994,-0.005,2,"Say ""hi""\r\n\r\nthere\\",C9,2024-01-31T01:00Z\n'
        '7,"NA",N/A,NULL,Rs 5,1e3, 7,1.0,"",nan,NaN\n'
        "7,MH,Pune,null,99999999.995,9999999999.99,5.,2147483648,na,C9,2024-02-30\n"
    ),
}

FULL_DOC = catalog_body(
    key="/works/1",
    title=" Dune Roads ",
    author_name=["Ann", "Bo", "Ann"],
    first_publish_year=2030,
    isbn=["1-1", "2", "3", "4"],
    publisher=["P1", "P2", "P3", "P4"],
    language=["hin", "eng"],
    number_of_pages_median=321,
    subject=list("abcdef"),
    edition_count=0,
    has_fulltext=True,
)

CATALOG = make_recordings(
    "search_title",
    ("Dune Roads", 200, FULL_DOC),
    ("Dune Roads", 200, catalog_body(title="Never asked")),
    ("Third Try", None, None),
    ("Third Try", 429, FULL_DOC),
    (
        "Third Try",
        200,
        catalog_body(author_name=["Cy"], isbn=["33"], first_publish_year=1999),
    ),
    ("Too Late", 200, FULL_DOC[:-1]),
    ("Too Late", 200, "[]"),
    ("Too Late", 200, FULL_DOC + " trailing"),
    ("Too Late", 200, FULL_DOC),
    (
        "Bare",
        200,
        catalog_body(key="", title=None, author_name=[], isbn=None, publisher=[]),
    ),
    ("Nowhere", 200, '{\n "docs": []\n}'),
    ("Nowhere", 200, FULL_DOC),
    ("NaN", 200, FULL_DOC),
    ("Unknown", 200, catalog_body()),
    ("dune roads", 200, "{}"),
    ("Odd Numbers", 200, None),
    ("Odd Numbers", 200, "null"),
    ("Odd Numbers", None, FULL_DOC),
)

VOLUMES = make_recordings(
    "search_query",
    ("intitle:Dune Roads", 200, volume_body(averageRating=1)),
    (
        "intitle:dune roads",
        200,
        volume_body(averageRating=4.5, categories=[], description=" "),
    ),
    ("intitle:Third Try", 503, volume_body(averageRating=2)),
    ("intitle:Third Try", 200, volume_body(averageRating=3)),
    ("intitle:Third Try+inauthor:Cy", 200, volume_body(pageCount=33)),
    (
        "intitle:Too Late",
        200,
        '{"items": [{"id": 1}, {"volumeInfo": {"pageCount": 9}}]}',
    ),
    ("intitle:Bare", 200, volume_body()),
    ("intitle:Nowhere", 200, '{"items": [{"volumeInfo": {"pageCount": 9}}'),
    ("intitle:Unknown", 200, volume_body(averageRating=5)),
    (
        "intitle:NaN",
        200,
        volume_body(
            categories=["a", "b"], description=SPECIAL_CHARS_TEXT, pageCount=150
        ),
    ),
    ("isbn:11", 200, volume_body(ratingsCount=7)),
    ("isbn:33", 200, '{"totalItems": 0}'),
)

CACHE = [
    {
        "title": "Dune Roads",
        "rating": 4.0,
        "ratings_count": 9,
        "pages": 300,
        "description": "ok",
    },
    {
        "title": SPECIAL_CHARS_TEXT.strip(),
        "rating": 3.0,
        "pages": 501,
        "description": SPECIAL_CHARS_TEXT,
    },
    {"title": "", "rating": 2.0, "pages": 10, "categories": "", "description": "nan"},
    {"title": "Odd Numbers", "rating": math.nan, "ratings_count": -3, "pages": -1},
    {"title": "First of All", "rating": 0.0, "pages": 0, "description": ""},
    {"title": " padded ", "rating": 4.5, "pages": 499},
]

BOOKS = [
    {"book_id": 1, "title": "Dune Roads", "api_found": True, "api_isbn": " 1-1 "},
    {
        "book_id": 7,
        "title": "Dune Roads",
        "api_isbn": "NAN",
        "api_author": "UNKNOWN AUTHOR",
    },
    {"book_id": 2, "title": " Third Try", "api_isbn": "3-3", "api_author": "Cy"},
    {
        "book_id": 3,
        "title": "Odd Numbers",
        "api_found": False,
        "api_first_publish_year": 2005,
    },
    {"book_id": 4, "title": "unknown", "api_isbn": "0", "api_first_publish_year": 2031},
    {"book_id": 5, "title": "nan", "api_isbn": "-", "api_author": " unknown"},
]

FACTS = [
    make_fact(1),
    make_fact(2, book_id=7, category_id=2, profit=20, profit_margin=None, quantity=3),
    make_fact(
        3, book_id=3, location_id=2, profit=19.99, purchase_date=dt.date(2022, 3, 31)
    ),
    make_fact(
        4, book_id=4, category_id=3, profit=999999, purchase_date=dt.date(2022, 4, 1)
    ),
    make_fact(
        5, book_id=2, profit=-1, quantity=-2, purchase_date=dt.date(2025, 12, 31)
    ),
    make_fact(
        6, profit=50, quantity=0, total_amount=0, purchase_date=dt.date(2016, 2, 29)
    ),
    make_fact(
        7,
        book_id=2**40,
        customer_id=99,
        profit=20.01,
        purchase_date=dt.date(2027, 1, 1),
    ),
    make_fact(2**40, category_id=99, location_id=99, profit=200),
]


def _scores(
    model: str, task: str, split: str, pairs: list[tuple], **extra_fields: object
) -> list[dict]:
    common_fields = {
        "model_name": model,
        "task": task,
        "target": "t",
        "data_split": split,
        **extra_fields,
    }
    return [
        {**common_fields, "actual": actual, "predicted": predicted}
        for actual, predicted in pairs
    ]


SCORES = [
    *_scores(
        "tied",
        "classification",
        "test",
        [(1, 0.5), (0, 0.5), (1, 0.0), (0, -0.0), (1, 7.0)],
    ),
    *_scores(
        "tied",
        "classification",
        "test",
        [(2, 0.9), (None, 0.1), (1, math.nan), (0, None)],
    ),
    *_scores(
        "one class", "classification", "test", [(0, 0.2), (0, 0.3), (1, math.inf)]
    ),
    *_scores("untested", "classification", "train", [(1, 0.9)]),
    *_scores(
        "a",
        "regression",
        "test",
        [(1, 1.5), (2, 2), (4, 3), (math.nan, 1), (1, -math.inf)],
    ),
    *_scores("B", "regression", "test", [(1, 1.5), (2, 2), (4, 3)]),
    *_scores("a", "regression", "train", [(0.1, 0.1)] * 3, fold=1),
    *_scores("a", "regression", "cv", [(1, 2), (1, 1)], fold=1),
    *_scores("a", "regression", "cv", [(1, 9), (2, -9)], fold=2),
    *_scores("no folds", "regression", "cv", [(1, 2), (3, 3)]),
]

TABLES = {
    schemas.STAGING: STAGED,
    schemas.SALE_FILES: [
        {"file_name": name, "file_text": text} for name, text in FILES.items()
    ],
    schemas.LEGACY_BOOKS: [
        *[{"title": "Dune Roads", "book_age": 3, "author": "Ann"}] * 2,
        {"title": "Dune Roads", "author": "Bo"},
        {"title": "", "book_age": 0},
        *[{"book_age": 5, "author": "No title"}] * 2,
    ],
    schemas.CATALOG_RESPONSES: CATALOG,
    schemas.VOLUME_RESPONSES: VOLUMES,
    schemas.VOLUME_CACHE: CACHE,
    schemas.FACT_SALES: FACTS,
    schemas.DIM_BOOK: BOOKS,
    schemas.DIM_CUSTOMER: [
        {"customer_id": 1, "customer_code": "C1"},
        {"customer_id": 2**35, "customer_code": "idle"},
    ],
    schemas.DIM_CATEGORY: [
        {"category_id": category_id, "category_name": name}
        for category_id, name in enumerate(
            ["Fiction", BOOKS_EMOJI, WIDE_LETTER], start=1
        )
    ],
    schemas.DIM_LOCATION: [
        {"location_id": 1, "city": "Pune", "state": "MH"},
        {"location_id": 2, "city": "Pune", "state": "KA"},
    ],
    schemas.MODEL_SCORES: [
        {"score_id": score_id, **row} for score_id, row in enumerate(SCORES)
    ],
}


def write_edge_case_tables(folder: Path) -> str:
    for table, rows in TABLES.items():
        write_file(folder / f"{table.name}.parquet", table, rows)
    return str(folder)


def write_empty_tables(folder: Path) -> str:
    for table in TABLES:
        write_file(folder / f"{table.name}.parquet", table, [])
    return str(folder)
