"""Merging differently shaped sources into one layout, and the interval
enrichment of the county rate estimates.

Two food-facility exports, a flat permit table and a nested listing table,
are each mapped by one ``select`` onto a shared 15-column layout, cast
explicitly, and unioned by name. Nothing here shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.columns import (
    array_item,
    join_parts,
    midpoint,
    parse_date,
    parse_leading_date,
    split_item,
)
from carelake.operators.tables import rename_columns, replicate_rows, union_by_name

# The shared facility layout, in order, with Spark SQL types.
FACILITY_LAYOUT = (
    ("datasetId", "string"), ("name", "string"), ("address1", "string"),
    ("address2", "string"), ("city", "string"), ("state", "string"),
    ("zip", "string"), ("tel", "string"), ("dateStart", "date"),
    ("dateEnd", "date"), ("type", "string"), ("geoX", "double"),
    ("geoY", "double"), ("county", "string"), ("id", "string"),
)

# Flat permit export columns that map one-to-one onto the layout.
PERMIT_FIELDS = {
    "datasetId": "HSISID", "name": "NAME", "address1": "ADDRESS1",
    "address2": "ADDRESS2", "city": "CITY", "state": "STATE",
    "zip": "POSTALCODE", "tel": "PHONENUMBER", "type": "FACILITYTYPE",
    "geoX": "X", "geoY": "Y",
}

# Nested listing fields that map one-to-one onto the layout.
LISTING_FIELDS = {
    "datasetId": "fields.id", "name": "fields.premise_name",
    "address1": "fields.premise_address1", "address2": "fields.premise_address2",
    "city": "fields.premise_city", "state": "fields.premise_state",
    "zip": "fields.premise_zip", "tel": "fields.premise_phone",
}


def _to_layout(cols: dict) -> list:
    return [cols[name].cast(dtype).alias(name) for name, dtype in FACILITY_LAYOUT]


def _with_id(cols: dict) -> dict:
    cols["id"] = join_parts([cols["state"], cols["county"], cols["datasetId"]], "_")
    return cols


def harmonize_permits(permits: DataFrame, county: str = "Wake") -> DataFrame:
    """Flat permits on the shared layout: renamed fields, the opening date
    from the leading ``yyyy-MM-dd``, no end date, a county tag and a
    ``state_county_datasetId`` id."""
    cols = {name: F.col(src) for name, src in PERMIT_FIELDS.items()}
    cols.update({"dateStart": parse_leading_date("RESTAURANTOPENDATE"),
                 "dateEnd": F.lit(None), "county": F.lit(county)})
    return permits.select(*_to_layout(_with_id(cols)))


def harmonize_listings(listings: DataFrame, county: str = "Durham") -> DataFrame:
    """Nested listings on the shared layout: struct fields lifted, the type
    taken after `` - `` in the description, coordinates from positions 0 and
    1 of ``geolocation``, a county tag and an id."""
    cols = {name: F.col(src) for name, src in LISTING_FIELDS.items()}
    cols.update({"dateStart": parse_date("fields.opening_date"),
                 "dateEnd": parse_date("fields.closing_date"),
                 "type": split_item("fields.type_description", " - ", 1),
                 "geoX": array_item("fields.geolocation", 0),
                 "geoY": array_item("fields.geolocation", 1),
                 "county": F.lit(county)})
    return listings.select(*_to_layout(_with_id(cols)))


def merge_facilities(permits: DataFrame, listings: DataFrame) -> DataFrame:
    """Both exports in one table, columns matched by name, repeats kept."""
    return union_by_name(harmonize_permits(permits), harmonize_listings(listings))


def facility_counts_by_type(facilities: DataFrame) -> DataFrame:
    return (facilities.groupBy("county", "type")
            .agg(F.count(F.lit(1)).alias("facilities"),
                 F.count_if(F.col("geoX").isNotNull() & F.col("geoY").isNotNull())
                 .alias("with_location")))


def facilities_opened_by_year(facilities: DataFrame) -> DataFrame:
    return (facilities.groupBy("county", F.year("dateStart").alias("year"))
            .agg(F.count(F.lit(1)).alias("opened"),
                 F.count_if(F.col("dateEnd").isNotNull()).alias("closed")))


# ------------------------------------------------------ rate intervals

# Confidence-limit columns and their short names.
INTERVAL_RENAMES = {"lower_confidence_limit": "lcl", "upper_confidence_limit": "ucl"}


def enrich_intervals(rates: DataFrame, copies: int = 61, mode: str = "default") -> DataFrame:
    """Enlarges the rate table to ``copies`` copies of every row and renames
    the confidence limits to ``lcl`` and ``ucl``.

    ``mode="default"`` adds the midpoint ``avg`` and copies ``lcl2``,
    ``ucl2``; ``"noop"`` stops after the renaming; ``"full"`` adds the three
    columns and drops them again, giving the ``noop`` rows.
    """
    mode = mode.lower()
    if mode not in ("default", "noop", "full"):
        raise ValueError(f"unknown mode {mode!r}")
    df = rename_columns(replicate_rows(rates, copies), INTERVAL_RENAMES)
    if mode == "noop":
        return df
    df = df.withColumns({"avg": midpoint("lcl", "ucl"), "lcl2": F.col("lcl"),
                         "ucl2": F.col("ucl")})
    return df.drop("avg", "lcl2", "ucl2") if mode == "full" else df


def rate_interval_width_by_state(rates: DataFrame) -> DataFrame:
    """Counties, mean rate and mean interval width per state and year."""
    width = F.col("upper_confidence_limit") - F.col("lower_confidence_limit")
    return (rates.groupBy("state", "year")
            .agg(F.count(F.lit(1)).alias("counties"),
                 F.avg("birth_rate").alias("mean_rate"),
                 F.avg(width).alias("mean_width")))


# ---------------------------------------------------- SQL restatements

_LAYOUT_SQL = ", ".join(n for n, _ in FACILITY_LAYOUT)

HARMONIZE_PERMITS_SQL = f"""
SELECT {_LAYOUT_SQL} FROM (
  SELECT HSISID AS datasetId, NAME AS name, ADDRESS1 AS address1, ADDRESS2 AS address2,
         CITY AS city, STATE AS state, POSTALCODE AS zip, PHONENUMBER AS tel,
         CASE WHEN regexp_matches(RESTAURANTOPENDATE, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN try_cast(substr(RESTAURANTOPENDATE, 1, 10) AS DATE) END AS dateStart,
         CAST(NULL AS DATE) AS dateEnd, FACILITYTYPE AS type,
         CAST(X AS DOUBLE) AS geoX, CAST(Y AS DOUBLE) AS geoY, 'Wake' AS county,
         STATE || '_' || 'Wake' || '_' || HSISID AS id
  FROM facility_permits)
"""

_LISTING_DATE = ("CAST(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}"
                 "( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
                 "THEN try_cast({c} AS TIMESTAMP) END AS DATE)")

HARMONIZE_LISTINGS_SQL = f"""
SELECT {_LAYOUT_SQL} FROM (
  SELECT f.id AS datasetId, f.premise_name AS name, f.premise_address1 AS address1,
         f.premise_address2 AS address2, f.premise_city AS city, f.premise_state AS state,
         f.premise_zip AS zip, f.premise_phone AS tel,
         {_LISTING_DATE.format(c='f.opening_date')} AS dateStart,
         {_LISTING_DATE.format(c='f.closing_date')} AS dateEnd,
         CASE WHEN len(string_split(f.type_description, ' - ')) >= 2
              THEN string_split(f.type_description, ' - ')[2] END AS type,
         CAST(f.geolocation[1] AS DOUBLE) AS geoX, CAST(f.geolocation[2] AS DOUBLE) AS geoY,
         'Durham' AS county, f.premise_state || '_' || 'Durham' || '_' || f.id AS id
  FROM (SELECT fields AS f FROM facility_listings))
"""

MERGE_FACILITIES_SQL = f"{HARMONIZE_PERMITS_SQL}\nUNION ALL\n{HARMONIZE_LISTINGS_SQL}"

FACILITY_COUNTS_BY_TYPE_SQL = f"""
SELECT county, type, count(*) AS facilities,
       count(*) FILTER (WHERE geoX IS NOT NULL AND geoY IS NOT NULL) AS with_location
FROM ({MERGE_FACILITIES_SQL}) GROUP BY county, type
"""

FACILITIES_OPENED_BY_YEAR_SQL = f"""
SELECT county, CAST(year(dateStart) AS INTEGER) AS year, count(*) AS opened,
       count(*) FILTER (WHERE dateEnd IS NOT NULL) AS closed
FROM ({MERGE_FACILITIES_SQL}) GROUP BY 1, 2
"""

_RATES_RENAMED_SQL = """
SELECT year, state, county, state_fips_code, county_fips_code, combined_fips_code,
       birth_rate, lower_confidence_limit AS lcl, upper_confidence_limit AS ucl
FROM county_birth_rates, range(61)
"""

RATE_INTERVALS_NOOP_SQL = _RATES_RENAMED_SQL

ENRICH_RATE_INTERVALS_SQL = f"""
SELECT *, (lcl + ucl) / 2 AS avg, lcl AS lcl2, ucl AS ucl2 FROM ({_RATES_RENAMED_SQL})
"""

RATE_INTERVAL_WIDTH_BY_STATE_SQL = """
SELECT state, year, count(*) AS counties, avg(birth_rate) AS mean_rate,
       avg(upper_confidence_limit - lower_confidence_limit) AS mean_width
FROM county_birth_rates GROUP BY state, year
"""
