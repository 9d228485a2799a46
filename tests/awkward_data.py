"""Generators for a small, fully synthetic test dataset of edge-case values."""

import csv
import io
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from larder.schema import INPUT_TABLES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}
SKEWED_FOOD_ID = 7
FOOD_IDS = [-(2**63), -5, 0, *range(1, 140), 2**53 + 1, 2**63 - 1]
BLANK_VALUES = [None, "", " ", "\t\xa0", "\N{IDEOGRAPHIC SPACE}"]
EDGE_CASE_TEXTS = ["NA", 'say "hi", ok', "back\\slash\\", "two\nlines", "cr\r\nlf\r"]
EDGE_CASE_TEXTS += ['"', '""', " padded ", "#1", "${x}", "it's"]
WORDS = [
    *"chicken Chickens soup SOUPS tomato tomatoes straw strawberry whey isolate running runs 2% low-fat AND".split(),
    *"crème brûlée Straße 김치 чай antidisestablishmentarianisms".split(),
    "cre\N{COMBINING GRAVE ACCENT}me",
]
SENTENCES = [None, "", "the thin line that lies", "Ración, einer der Ersten"]
FOOD_DATA_TYPES = ["branded_food"] * 6 + [
    " BRAND",
    "foundation_food",
    "sr_legacy_food",
    "FNDDS",
    "sub sample",
    "",
    None,
]
AMOUNTS = [None, math.nan, math.inf, 0.0, -0.001, 2.675, 12.5, 0.125, 1e9]
NUTRIENTS = [
    ("Protein", "G"),
    ("Total lipid (fat)", "G"),
    ("Carbohydrate, by difference", "G"),
    ("Sodium, Na", "MG"),
    ("Energy (Atwater General Factors)", "KCAL"),
    ("Energy (Atwater Specific Factors)", "kcal"),
    ("Energy", "kJ"),
    ("Protein", "G"),
    ("PROTEIN", "G"),
    ("fdc_id", None),
    ("_unlabelled", ""),
    (None, "MG"),
    (' a.b `c` "d",\n${e}\\ it\'s ', None),
    ("β-carotene 🥕", "UG"),
    ("Energy", "KCAL"),
]
# This nutrient is measured only in a correction, so merging the feed changes the canonical energy label.
LATE_NUTRIENT_INDEX = len(NUTRIENTS) - 1
RAW_NUMBERS = [
    "1.50",
    "1.5",
    " 2 ",
    ".5",
    "5.",
    "1.5E-2",
    "-0",
    "",
    "trace",
    "1,5",
    "nan",
    "inf",
    "1e999",
    "\t3",
    "1d",
]
MALFORMED_RECORDS = [
    None,
    "",
    '1,"open',
    '1,"a"b',
    '1,a"b',
    "1,a\nb",
    ",,,,,,,,,,,,,,",
    "1",
    " ",
]


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every input table as Parquet. Omitted tables are empty and omitted trailing columns are null."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, types in INPUT_TABLES.items():
        columns = {
            column: dtype
            for column, dtype in types.items()
            if (name, column) != ("food_nutrient", "source_id")
        }
        schema = pa.schema(
            {column: ARROW_TYPES[dtype] for column, dtype in columns.items()}
        )
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def write_edge_case_data(data_dir: Path, seed: int = 0) -> str:
    """Write the edge-case dataset. It is skewed: one food has a third of the measurements."""
    rng = random.Random(seed)
    return write_tables(
        data_dir,
        **_generate_dump_tables(rng),
        **_generate_archive_tables(rng),
        **_generate_feed_tables(rng),
    )


def _text(rng: random.Random) -> str | None:
    if rng.random() < 0.25:
        return rng.choice(BLANK_VALUES + EDGE_CASE_TEXTS)
    return " ".join(rng.choices(WORDS, k=rng.randint(1, 4)))


def _random_amount(rng: random.Random) -> float | None:
    return rng.choice(AMOUNTS) if rng.random() < 0.15 else round(rng.uniform(0, 25), 1)


def _random_ingredients(rng: random.Random) -> str | None:
    delimiters = [", ", ", ", " (", ") ", "[", "]", ";", ": ", ".", "\n", "\xa0 "]
    ingredients = "".join(
        rng.choice(WORDS[:8]) + rng.choice(delimiters) for _ in range(rng.randint(1, 9))
    )
    return rng.choice([ingredients, ingredients, ingredients + "salt", _text(rng)])


def _generate_dump_tables(rng: random.Random) -> dict[str, list[tuple]]:
    dates = [None, date(2020, 1, 1), date(2021, 6, 1), date(2022, 3, 5)]
    barcodes = [
        None,
        "",
        "NA",
        "000",
        "4.1E+11",
        "0012",
        "12",
        " 1-2\xa0",
        "12\n",
        *map(str, range(100, 140)),
    ]
    sizes = [
        30.0,
        30.0,
        100.0,
        28.35,
        40.0,
        1.5,
        250.0,
        0.0,
        -5.0,
        math.nan,
        math.inf,
        None,
    ]
    units = ["g"] * 7 + [" Grams\xa0", "mL", "litre", "fl oz", "GRM", " ", "", None]
    owners = ["Acme", " ACME\t", "Bolt & Sons", *BLANK_VALUES[:3]]
    categories = ["1"] * 5 + ["2", "3", "4", "01", "", None]
    measured_food_ids = [*FOOD_IDS[:-9], 2**63 - 1, 999]
    pairs = [
        (food, nutrient)
        for food in measured_food_ids
        for nutrient in range(6)
        if rng.random() < 0.9
    ]
    nutrient_ids = [None, 77, 78, *range(LATE_NUTRIENT_INDEX)]
    pairs += [
        (rng.choice([None, 998, *FOOD_IDS[:90]]), rng.choice(nutrient_ids))
        for _ in range(500)
    ]
    pairs += [
        (SKEWED_FOOD_ID, rng.choice(nutrient_ids)) for _ in range(len(pairs) // 2)
    ]
    row_seqs = rng.sample(
        [-(2**63), 2**63 - 1, *range(-20, len(pairs) - 22)], len(pairs)
    )
    return {
        "food": [
            (
                i,
                rng.choice(FOOD_DATA_TYPES),
                _text(rng),
                rng.choice(categories),
                rng.choice(dates),
            )
            for i in FOOD_IDS
        ],
        "branded_food": [
            (
                i,
                rng.choice(owners),
                _text(rng),
                _text(rng),
                rng.choice(barcodes),
                _text(rng),
                _random_ingredients(rng),
            )
            + (rng.choice(sizes), rng.choice(units), _text(rng))
            for i in [*FOOD_IDS, 999]
            if rng.random() < 0.9
        ],
        "food_nutrient": [
            (
                seq,
                *pair,
                _random_amount(rng),
                rng.choice([None, 1, 2, 3, 9]),
                3,
                _random_amount(rng),
                None,
                None,
                None,
                _text(rng),
            )
            for seq, pair in zip(row_seqs, pairs)
        ],
        "nutrient": [
            (i, *label, rng.choice(["018", "", None]), _random_amount(rng))
            for i, label in enumerate(NUTRIENTS)
        ],
        "food_category": [
            ("1", "Soups"),
            ("2", " "),
            ("3", None),
            ("4", " Soups"),
            ("", "Nameless"),
        ],
        "food_nutrient_derivation": [
            (1, "A", "Analytical", 1),
            (2, "", None, 5),
            (3, "NA", " x ", None),
        ],
        "food_nutrient_source": [(1, "01", "Laboratory")],
        "documents": [
            *((i, rng.choice([*SENTENCES, _text(rng)])) for i in range(70)),
            (70, "the " * 30_000 + "entre elles"),
        ],
    }


def _generate_archive_tables(rng: random.Random) -> dict[str, list[tuple]]:
    column_values = {
        "fdc_id": [
            "1",
            "2",
            "3",
            "4",
            "5",
            "2.0",
            "0.3E1",
            " 4 ",
            "2.5",
            "",
            str(2**53 + 1),
            str(2**63),
        ],
        "nutrient_id": ["1", "2", "3", "4", ""],
        "id": ["1", "2", "3", "1.0", ""],
        "derivation_id": ["1", "2", ""],
        "source_id": ["1", "3", "", ""],
        "food_category_id": ["1", "2", "1.0", ""],
        "data_type": ["branded_food", "branded_food", "foundation_food", ""],
        "name": ["Protein", "Energy", "Energy (Atwater General Factors)", ""],
        "unit_name": ["G", "g", "kcal", "KCAL"],
        "serving_size_unit": ["g", "g", "ml", "oz"],
        "min_year_acquired": ["2019", "2019.0", "3000000000"],
        **dict.fromkeys(
            ["amount", "serving_size", "rank"], RAW_NUMBERS[:6] * 3 + RAW_NUMBERS
        ),
    }
    all_headers = {
        "food.csv": "description,fdc_id,data_type,food_category_id",
        "nutrient.csv": '\N{BYTE ORDER MARK}"id","name","unit_name","nutrient_nbr","number","rank"',
        "food_nutrient.csv": "amount,fdc_id,nutrient_id,amount,derivation_id,source_id,footnote,min_year_acquired",
        "food_category.csv": "id,description",
        "branded_food.csv": "fdc_id,gtin_upc,brand_owner,ingredients,serving_size,serving_size_unit,Extra",
        "food_nutrient_derivation.csv": "id,code,description,source_id",
        "food_nutrient_source.csv": "id,code,description",
    }
    dumps = {
        "2020-01-01": all_headers,
        "": {
            **all_headers,
            "food_category.csv": "code,description",
            "nutrient.csv": "id,name,unit_name,nutrient_nbr",
        },
        "a/b c=1": {
            name: all_headers[name]
            for name in ("food.csv", "nutrient.csv", "food_nutrient.csv")
        },
        "Zed": {
            "food_nutrient.csv": "nutrient_id,fdc_id,amount",
            "Food.csv": "fdc_id,amount",
        },
        "broken": {
            **all_headers,
            "food.csv": 'fdc_id,"data_type',
            "branded_food.csv": "",
        },
    }

    def generate_record(header: str) -> str | None:
        if rng.random() < 0.12:
            return rng.choice(MALFORMED_RECORDS)
        columns = header.lstrip("\N{BYTE ORDER MARK}").replace('"', "").split(",")
        buffer = io.StringIO()
        writer = csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        )
        writer.writerow(
            [
                rng.choice(column_values[name]) if name in column_values else _text(rng)
                for name in columns
            ]
        )
        return buffer.getvalue().removesuffix("\r\n")

    file_rows, records = [], [(404, "1,2,3")]
    for dump_name, headers in dumps.items():
        for name, header in headers.items():
            is_large = "fdc_id" in header or not header
            inline_records = (
                None if is_large else [generate_record(header) for _ in range(5)]
            )
            file_rows.append((len(file_rows), dump_name, name, header, inline_records))
            n_records = 120 if name == "food_nutrient.csv" else 10 if is_large else 1
            records += [
                (file_rows[-1][0], generate_record(header)) for _ in range(n_records)
            ]
    rng.shuffle(records)
    return {
        "dump_file": file_rows,
        "dump_record": [(seq - 50, *row) for seq, row in enumerate(records)],
    }


def _generate_feed_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def random_timestamp() -> datetime:
        return datetime(2025, 3, 2, tzinfo=UTC) + timedelta(
            days=rng.randint(0, 2), microseconds=rng.choice([-1, 0])
        )

    def duplicate_and_shuffle(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 4)
        return rng.sample(rows, len(rows))

    def generate_change(change_id: int) -> tuple:
        operation = rng.choice(["upsert"] * 5 + ["delete"] * 3 + ["UPSERT", None])
        return (
            change_id,
            random_timestamp(),
            operation,
            rng.choice(
                [None, 997, 998, SKEWED_FOOD_ID, SKEWED_FOOD_ID, *FOOD_IDS[:40]]
            ),
        )

    queries = [
        "s",
        "chicken s",
        "soup soup",
        "chikcen",
        "tomatto",
        "sop up",
        "김치치치",
        "antidisestablishmentarianisn",
    ]
    queries += [
        "antidisestablishmentar",
        "xantidisestablishmentarianism",
        '"soup"',
        "description:soup",
        "^chicken",
    ]
    queries += ["chicken soup " * 9, "chicken soup " * 9 + "s"]
    pages = [None, -1, 0, 1, 1, 1, 2, 3, 400, 2**31 - 1]
    requests = [
        (
            i,
            i // 3,
            random_timestamp(),
            rng.choice([_text(rng), rng.choice(WORDS), rng.choice(queries)]),
            rng.choice(pages),
        )
        + (rng.choice([None, SKEWED_FOOD_ID, 999, 12345, *rng.sample(FOOD_IDS, 4)]),)
        for i in range(200)
    ]
    corrections = [
        (
            *generate_change(i),
            rng.choice([None, 77, *range(LATE_NUTRIENT_INDEX)]),
            _random_amount(rng),
        )
        for i in range(300)
    ]
    food_changes = [
        (
            *generate_change(i),
            rng.choice(FOOD_DATA_TYPES),
            _text(rng),
            rng.choice(["1", ""]),
        )
        for i in range(60)
    ]
    return {
        "search_request": duplicate_and_shuffle(requests),
        "food_change": duplicate_and_shuffle(food_changes),
        "food_nutrient_change": duplicate_and_shuffle(
            [
                *corrections,
                (300, random_timestamp(), "upsert", 996, LATE_NUTRIENT_INDEX, 55.0),
            ]
        ),
    }
