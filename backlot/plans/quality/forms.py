"""Field-level validation of the movie edit form."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, length, lit, struct, when

from backlot.functions.text import blank_to_null, is_malformed_number, parse_number
from backlot.operators.columns import named, project
from backlot.operators.constraints import CHECK, FK_PARENT, NOT_NULL, OTHER
from backlot.operators.joins import flag_matches
from backlot.rules.forms import INSERT, UPDATE, forms_for
from backlot.sources.catalogue import Catalogue, Source
from backlot.sources.scratch import materialize
from backlot.sources.snapshots import publish_version

Range = tuple[int | None, int | None]

# Form field limits; ranges are inclusive. The form also caps the producer number at 100,
# but certificate numbers now exceed that, so no upper bound is enforced here.
FORM_RANGES: Mapping[str, Range] = {
    "year": (1900, 2025),
    "length": (50, 300),
    "pno": (1, None),
}
FORM_MAX_LENGTHS = {"title": 100, "sname": 50}


def is_outside(value: Column, bounds: Range) -> Column:
    """Return whether the value is outside the inclusive range. A ``None`` bound is never violated."""
    lower, upper = bounds
    return (value < lit(lower)) | (value > lit(upper))


def _first_violations(ranges: Mapping[str, Range]) -> dict[str, Column]:
    def is_missing(field: str) -> Column:
        return blank_to_null(field).isNull()

    def is_too_long(field: str) -> Column:
        return length(field) > FORM_MAX_LENGTHS[field]

    def is_out_of_range(field: str, value: Column) -> Column:
        return is_outside(value, ranges.get(field, (None, None)))

    return {
        "title": when(is_missing("title"), NOT_NULL).when(is_too_long("title"), OTHER),
        "year": when(is_missing("year"), NOT_NULL)
        .when(is_malformed_number("year"), OTHER)
        .when(is_out_of_range("year", parse_number("year")), CHECK),
        "length": when(is_malformed_number("length"), OTHER).when(
            is_out_of_range("length", parse_number("length")), CHECK
        ),
        "sname": when(is_too_long("sname"), OTHER).when(
            ~is_missing("sname") & ~col("studio_known"), FK_PARENT
        ),
        "pno": when(is_out_of_range("pno", col("pno")), CHECK).when(
            isnotnull("pno") & ~col("producer_known"), FK_PARENT
        ),
    }


def validate_movie_forms(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    ranges: Mapping[str, Range] = FORM_RANGES,
) -> DataFrame:
    """Validate the insert and update forms and return the first violation for each invalid field.

    Publishes valid forms to ``clean_forms`` and invalid forms, with their violations, to ``faulty_forms``. Omit a field
    from ``ranges`` to disable its range check, or set a bound to ``None`` to disable only that bound.
    """
    cat = Catalogue.open(spark, source)
    forms = forms_for(cat.movie_forms, INSERT, UPDATE)
    flagged = flag_matches(
        forms, project(cat.studio, sname="name"), "sname", "studio_known"
    )
    flagged = flag_matches(
        flagged, project(cat.movieexec, pno="certno"), "pno", "producer_known"
    )
    violations = _first_violations(ranges)
    validated = materialize(
        project(flagged, *forms.columns, faults=struct(*named(**violations)))
    )
    is_valid = coalesce(*[f"faults.{field}" for field in violations]).isNull()
    tables = {
        "clean_forms": validated.where(is_valid).drop("faults"),
        "faulty_forms": validated.where(~is_valid),
    }
    invalid_forms = publish_version(spark, tables, output_dir).read("faulty_forms")
    return (
        invalid_forms.select("seq", "faults.*")
        .unpivot("seq", list(violations), "field", "violation")
        .dropna()
    )
