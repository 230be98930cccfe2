"""Declared schemas of the raw feeds, staging tables, dimensions and facts.

Raw feeds are read with these schemas instead of inference: inference costs an
extra scan, and it would turn text timestamps into session-zone timestamps and
hex transponder ids such as ``400e12`` into doubles.

``WAREHOUSE_SPEC`` lists, per warehouse table, the columns with a declared
text width (counted in UTF-8 bytes) or a NOT NULL constraint; every write of a
table enforces them.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


_TYPES = {
    "STRING": StringType(),
    "INT": IntegerType(),
    "BIGINT": LongType(),
    "BINARY": BinaryType(),
    "DOUBLE": DoubleType(),
}


def _struct(spec: str) -> StructType:
    """A flat schema from ``"name TYPE, name TYPE"`` with the types above; all nullable."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name]))
    return StructType(fields)


# Raw flight files: sixteen columns in file order; times and codes are text.
FLIGHTS_RAW = _struct(
    "callsign STRING, number STRING, icao24 STRING, registration STRING, typecode STRING, "
    "origin STRING, destination STRING, firstseen STRING, lastseen STRING, day STRING, "
    "latitude_1 DOUBLE, longitude_1 DOUBLE, altitude_1 DOUBLE, "
    "latitude_2 DOUBLE, longitude_2 DOUBLE, altitude_2 DOUBLE"
)

# The landed flight table: the raw columns plus the base name of the source file.
FLIGHTS_LANDED = StructType(FLIGHTS_RAW.fields + [StructField("source_file", StringType())])

FLIGHT_COLUMNS = [f.name for f in FLIGHTS_LANDED.fields]

# The airport list feed; jobs pick six of these columns by name.
AIRPORTS_RAW = _struct(
    "id INT, ident STRING, type STRING, name STRING, latitude_deg DOUBLE, longitude_deg DOUBLE, "
    "elevation_ft INT, continent STRING, iso_country STRING, iso_region STRING, "
    "municipality STRING, scheduled_service STRING, gps_code STRING, iata_code STRING"
)

# The six airport feed columns that staging picks by name.
AIRPORTS_PICKED = _struct(
    "id INT, ident STRING, type STRING, name STRING, iso_country STRING, municipality STRING"
)

COUNTRIES_RAW = _struct("name STRING, alpha_2 STRING, alpha_3 STRING")

CASES_RAW = _struct(
    "date_reported STRING, country_code STRING, country STRING, who_region STRING, "
    "new_cases BIGINT, cumulative_cases BIGINT, new_deaths BIGINT, cumulative_deaths BIGINT"
)

VACCINATION_FIELDS = [
    "total_vaccinations",
    "people_vaccinated",
    "total_vaccinations_per_hundred",
    "people_vaccinated_per_hundred",
    "daily_vaccinations",
    "daily_vaccinations_per_million",
    "daily_vaccinations_raw",
    "people_fully_vaccinated",
    "people_fully_vaccinated_per_hundred",
]

VACCINATION_ELEMENT = StructType(
    [StructField("date", StringType())] + [StructField(f, DoubleType()) for f in VACCINATION_FIELDS]
)

VACCINATIONS_RAW = StructType(
    [
        StructField("country", StringType()),
        StructField("iso_code", StringType()),
        StructField("data", ArrayType(VACCINATION_ELEMENT)),
    ]
)

TWEETS_RAW = StructType(
    [
        StructField("tweet_id", LongType()),
        StructField("date", StringType()),
        StructField("keywords", ArrayType(StringType())),
        StructField(
            "location",
            StructType([StructField("country", StringType()), StructField("state", StringType())]),
        ),
        StructField("lang", StringType()),
        StructField("sentiment", StringType()),
    ]
)

MANIFEST_RAW = _struct("value STRING")

LOAD_LEDGER = StructType(
    [
        StructField("file_name", StringType()),
        StructField("loaded_at", TimestampType()),
        StructField("status", StringType()),
    ]
)

# A ledger that also keeps what each file held, whatever the order of its rows.
FILE_LEDGER = StructType(LOAD_LEDGER.fields + [StructField("fingerprint", StringType())])

# Staging tables, columns in load order.
FLIGHTS_STAGING = _struct(
    "callsign STRING, transponder_id STRING, aircraft_id STRING, aircraft_type STRING, "
    "depart_airport_id STRING, arrival_airport_id STRING, depart_at STRING, arrival_at STRING"
)

TWEETS_STAGING = _struct("date STRING, keywords STRING, country STRING, tweet_id BIGINT")

AIRPORTS_STAGING = _struct(
    "id INT, code STRING, type STRING, name STRING, iso_country STRING, municipality STRING"
)

COVID_STAGING = CASES_RAW

VACCINATION_STAGING = StructType(
    VACCINATION_ELEMENT.fields
    + [StructField("country", StringType()), StructField("iso_code", StringType())]
)

COUNTRIES_STAGING = COUNTRIES_RAW

# Dimensions.
DIM_DATE = StructType(
    [
        StructField("date_id", IntegerType()),
        StructField("full_date", DateType()),
        StructField("year_number", IntegerType()),
        StructField("year_week_number", IntegerType()),
        StructField("year_day_number", IntegerType()),
        StructField("qtr_number", IntegerType()),
        StructField("month_number", IntegerType()),
        StructField("month_name", StringType()),
        StructField("week_day_number", IntegerType()),
        StructField("day_name", StringType()),
        StructField("day_is_weekday", IntegerType()),
        StructField("day_is_last_of_month", IntegerType()),
    ]
)

DIM_COUNTRY = _struct("id INT, name STRING, iso2 STRING, iso3 STRING")

DIM_AIRPORT = _struct(
    "id INT, ref_id INT, code STRING, type STRING, name STRING, municipality STRING, "
    "country_iso2 STRING"
)

DIM_AIRLINE = _struct("id INT, code STRING, name STRING")

# Facts.
F_AIRPORT_ARRIVALS = _struct(
    "fk_date INT, country_iso2 STRING, airport_code STRING, nr_arrivals INT"
)

F_AIRLINE_FLIGHTS = _struct(
    "fk_date INT, airline_code STRING, arrival_code STRING, departure_code STRING, nr_planes INT"
)

F_COUNTRY_COVID = _struct(
    "fk_date INT, country_iso2 STRING, new_cases INT, cumulative_cases INT, new_deaths INT, "
    "cumulative_deaths INT, people_vaccinated INT, people_vaccinated_per_hundred DOUBLE, "
    "people_fully_vaccinated INT, people_fully_vaccinated_per_hundred DOUBLE"
)

F_SOCIAL_DAILY = _struct("fk_date INT, country_iso2 STRING, sentiment STRING, n_posts BIGINT")

# One mergeable summary of the aircraft that arrived at each airport on each day.
AIRCRAFT_SUMMARIES = _struct("fk_date INT, country_iso2 STRING, airport_code STRING, aircraft BINARY")

# Declared constraints per warehouse table: column -> (width in bytes or None, not null).
# Bare text columns carry no declared width and are not listed.
WAREHOUSE_SPEC: dict[str, dict[str, tuple[int | None, bool]]] = {
    "airports_staging": {
        "code": (25, False),
        "type": (25, False),
        "name": (150, False),
        "iso_country": (10, False),
        "municipality": (150, False),
    },
    "countries_staging": {
        "name": (150, False),
        "alpha_2": (2, False),
        "alpha_3": (3, False),
    },
    "dim_country": {
        "iso2": (2, False),
        "iso3": (3, False),
    },
    "dim_airport": {
        "id": (None, True),
        "code": (15, True),
        "type": (25, False),
        "name": (150, False),
        "municipality": (150, False),
        "country_iso2": (2, False),
    },
    "dim_airline": {
        "id": (None, True),
        "code": (10, True),
        "name": (150, False),
    },
    "f_airportarrivals": {
        "fk_date": (None, True),
        "country_iso2": (2, False),
        "airport_code": (10, False),
        "nr_arrivals": (None, True),
    },
    "f_airlineflights": {
        "fk_date": (None, True),
        "airline_code": (10, False),
        "arrival_code": (10, False),
        "departure_code": (10, False),
    },
    "f_countrycovid": {
        "fk_date": (None, True),
        "country_iso2": (2, True),
    },
}

TABLE_SCHEMAS: dict[str, StructType] = {
    "flights_staging": FLIGHTS_STAGING,
    "flights_rejected": FLIGHTS_STAGING,
    "tweets_staging": TWEETS_STAGING,
    "airports_staging": AIRPORTS_STAGING,
    "covid_staging": COVID_STAGING,
    "vaccination_staging": VACCINATION_STAGING,
    "countries_staging": COUNTRIES_STAGING,
    "v_dim_date": DIM_DATE,
    "dim_country": DIM_COUNTRY,
    "dim_airport": DIM_AIRPORT,
    "dim_airline": DIM_AIRLINE,
    "f_airportarrivals": F_AIRPORT_ARRIVALS,
    "f_airlineflights": F_AIRLINE_FLIGHTS,
    "f_countrycovid": F_COUNTRY_COVID,
    "f_socialdaily": F_SOCIAL_DAILY,
    "aircraft_summaries": AIRCRAFT_SUMMARIES,
}

REPORT_ROW_COUNT = _struct("table_name STRING, row_count BIGINT")
REPORT_GATE = StructType(
    [
        StructField("table_name", StringType()),
        StructField("row_count", LongType()),
        StructField("passed", BooleanType()),
    ]
)
