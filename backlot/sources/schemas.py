"""Declared schemas of the catalogue tables and their change feeds."""

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
FLAG = BooleanType()
MONEY = DecimalType(18, 2)
MAX_MONEY = Decimal(10**MONEY.precision - 1).scaleb(-MONEY.scale)

MOVIE_KEY = ["title", "year"]
CATALOGUE_TABLES = ("movie", "movieexec", "studio", "moviestar", "starsin")

# Key columns of each table. starsin has no primary key, so the whole row is used and duplicates are possible.
RECORD_KEYS = {
    "movie": MOVIE_KEY,
    "movieexec": ["certno"],
    "studio": ["name"],
    "moviestar": ["name"],
    "starsin": ["movietitle", "movieyear", "starname"],
}


class ForeignKey(NamedTuple):
    """Columns of a child table that reference the key of a parent table."""

    child: str
    columns: list[str]
    parent: str


FOREIGN_KEYS = {
    "studio_president": ForeignKey("studio", ["presno"], "movieexec"),
    "movie_producer": ForeignKey("movie", ["producerno"], "movieexec"),
    "movie_studio": ForeignKey("movie", ["studioname"], "studio"),
    "starsin_movie": ForeignKey("starsin", ["movietitle", "movieyear"], "movie"),
    "starsin_star": ForeignKey("starsin", ["starname"], "moviestar"),
}


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


_MOVIE_FIELDS = dict(
    title=TEXT, year=INT, length=INT, incolor=TEXT, studioname=TEXT, producerno=LONG
)
_STAR_FIELDS = dict(name=TEXT, address=TEXT, gender=TEXT, birthdate=DateType())
_INGESTION_FIELDS = dict(seq=LONG, submitted_at=TimestampType())

SCHEMAS = {
    "movie": _build_schema(**_MOVIE_FIELDS),
    "movieexec": _build_schema(certno=LONG, name=TEXT, address=TEXT, networth=MONEY),
    "studio": _build_schema(name=TEXT, address=TEXT, presno=LONG),
    "moviestar": _build_schema(**_STAR_FIELDS),
    "starsin": _build_schema(movietitle=TEXT, movieyear=INT, starname=TEXT),
    "movie_inserts": _build_schema(**_INGESTION_FIELDS, **_MOVIE_FIELDS),
    "star_inserts": _build_schema(**_INGESTION_FIELDS, **_STAR_FIELDS),
    "starplays_inserts": _build_schema(
        **_INGESTION_FIELDS, title=TEXT, year=INT, name=TEXT
    ),
    "exec_changes": _build_schema(
        **_INGESTION_FIELDS,
        op=TEXT,
        certno=LONG,
        name=TEXT,
        address=TEXT,
        networth=MONEY,
        amount=MONEY,
    ),
    "movie_forms": _build_schema(
        **_INGESTION_FIELDS,
        submit=TEXT,
        title=TEXT,
        year=TEXT,
        length=TEXT,
        pno=LONG,
        sname=TEXT,
        mv=ArrayType(TEXT),
    ),
    "load_requests": _build_schema(
        seq=LONG, name=TEXT, age=INT, address=TEXT, extra=TEXT, new_name=TEXT
    ),
    "saved_searches": _build_schema(
        search_id=LONG,
        page=TEXT,
        title=TEXT,
        use_like=FLAG,
        case_sensitive=FLAG,
        length_min=INT,
        length_max=INT,
        birth_year=INT,
        gender=TEXT,
        year=INT,
        length=INT,
        producerno=LONG,
        studioname=TEXT,
    ),
}

# A mirror of the catalogue, in which studios and stars share one table.
SCHEMAS |= {
    f"mirror_{name}": SCHEMAS[name] for name in ("movie", "movieexec", "starsin")
}
SCHEMAS["mirror_studio_star"] = _build_schema(
    **_STAR_FIELDS, is_studio=FLAG, presno=LONG
)

# Storage schema of executives after raises, which may overflow the declared networth type.
RAISED_EXECUTIVES_SCHEMA = _build_schema(
    certno=LONG, name=TEXT, address=TEXT, networth=DecimalType(38, MONEY.scale)
)

MOVIE_COLUMNS = SCHEMAS["movie"].names
STAR_COLUMNS = SCHEMAS["moviestar"].names
EXEC_COLUMNS = SCHEMAS["movieexec"].names
