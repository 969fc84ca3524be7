"""Small input tables with far more dirty data and skew than a production feed.

All names, addresses and corrupted values are synthetic.
"""

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta

from hearthline.sources.tables import TABLE_COLUMNS

EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "0",
    "-0",
    "-3",
    "3.",
    ".5",
    "+7",
    "1e3",
    "1E+999",
    "1e15",
    "12d",
    "0x1p3",
    "NaN",
    "Infinity",
    "$1,200",
    "1,200",
    "TBD",
    "\t4\N{NO-BREAK SPACE}",
    "5\n",
    "\N{ARABIC-INDIC DIGIT FIVE}",
    "1.2.3",
    "--",
]
EDGE_CASE_DATES = [
    None,
    "",
    "TBD",
    "2024-02-30",
    "2024-13-01",
    "03/15/2024",
    "2024-3-5",
    "2024",
    "3024-01-01",
    "1677-12-31",
    "1678-01-01",
    "2261-12-31 23:59:59",
    "2024-03-10 02:30:00",
    "2024-03-10T24:00:00",
    "2024-03-10 12:00",
    "\N{EM SPACE}2025-11-02T01:30:00 ",
    "2024-03-10 12:00:00Z",
    "2024-03-10\n",
]
EDGE_CASE_TEXT = [
    None,
    "",
    " ",
    "N/A",
    "null",
    'a "quoted", text',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    " padded ",
    "#1",
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "Peña",
    "Pen\N{COMBINING TILDE}a",
    '"',
    "long " * 9000,
]
EDGE_CASE_PROPERTY_TYPES = [
    None,
    "",
    " ",
    "residential",
    "\tRESIDENTIAL\N{NO-BREAK SPACE}",
    "Residential ",
    "Land",
    "(missing)",
]
# Covers repeated coordinates, a shared border, a vertex, a polygon hole, bounding box corners and out-of-bounds points.
EDGE_CASE_POINTS = [
    ("-119", "35.5"),
    ("-120", "35"),
    ("-119.7", "35.3"),
    ("-124.5", "32.0"),
    ("-114", "42.1"),
    ("-120.03", "35.5"),
    ("0", "0"),
    ("119.5", "35.5"),
    ("35.5", "-119.5"),
    (None, "0"),
    ("-119.5", None),
    ("-116.75", "35.5"),
]


def square(west, south, side):
    """Return a closed square ring with the given southwest corner and side length."""
    return [
        [west, south],
        [west + side, south],
        [west + side, south + side],
        [west, south + side],
        [west, south],
    ]


def polygon(*rings):
    """Build a GeoJSON Polygon from ``rings``."""
    return {"type": "Polygon", "coordinates": list(rings)}


def islands(*rings):
    """Build a GeoJSON MultiPolygon with one polygon per ring, deliberately putting ``coordinates`` before ``type``."""
    return {"coordinates": [[ring] for ring in rings], "type": "MultiPolygon"}


def feature_collection(districts, crs=None):
    """Serialize ``(type, name, geometry)`` tuples as a GeoJSON FeatureCollection."""
    features = [
        {
            "type": "Feature",
            "properties": {"DistrictType": district_type, "DistrictName": name},
            "geometry": geometry,
        }
        for district_type, name, geometry in districts
    ]
    crs_member = {"crs": {"type": "name", "properties": {"name": crs}}} if crs else {}
    return json.dumps({"type": "FeatureCollection", "features": features, **crs_member})


def to_mercator(ring):
    """Project a ring from degrees to Web Mercator metres."""
    return [
        [6378137 * math.radians(x), 6378137 * math.asinh(math.tan(math.radians(y)))]
        for x, y in ring
    ]


def csv_line(values, quoting=csv.QUOTE_MINIMAL):
    """Format ``values`` as one CSV record without a line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


DISTRICTS = [
    ("Unified", "Holed", polygon(square(-120, 35, 1), square(-119.75, 35.25, 0.125))),
    ("Unified", "Holed", polygon(square(-120, 35.5, 0.5)[::-1])),
    ("Unified", 'Twin "Isles" é', islands(square(-119, 35, 1), square(-121, 37, 1))),
    (
        "Unified",
        "Bow",
        polygon([[-117, 35], [-116, 36], [-116, 35], [-116, 35], [-117, 36]]),
    ),
    ("Unified", "Flat", polygon([[-119.9, 35.5], [-119.1, 35.5], [-119.9, 35.5]])),
    ("Unified", None, polygon(square(-118, 35, 1))),
    ("Unified", "Nowhere", None),
    ("Unified", "Dot", {"type": "Point", "coordinates": [-119.5, 35.5]}),
    ("unified", "Lower", polygon(square(-118, 35, 1))),
    ("High", "Vast", polygon(square(-1e9, -1e9, 2e9))),
    ("High", "Overlap", polygon([[x, y, 12] for x, y in square(-119.6, 35.1, 0.8)])),
    (None, "Untyped", polygon(square(-120, 35, 2))),
]


def make_edge_case_tables(num_records=360):
    """Generate all input tables by name. One county, one listing key and one point each hold a third of the sales."""
    rng = random.Random(7)
    sold = [_make_record(rng, index) for index in range(num_records)]
    sold += [
        {**rng.choice(sold), "row_id": 9_000_000_000_000 + index} for index in range(30)
    ]
    listings = [_make_record(rng, index, keys=60) for index in range(num_records)]
    files, lines = _extracts(rng)
    mercator_districts = [
        (district_type, name, polygon(to_mercator(square(-119.83, 35.13, 0.6))))
        for district_type, name, _ in DISTRICTS[1:4]
    ]
    geometries = [
        json.dumps(geometry) if geometry else None for _, _, geometry in DISTRICTS
    ]
    features = [
        (*district[:2], geojson)
        for district, geojson in zip(DISTRICTS, geometries, strict=True)
    ]
    features += [
        ("Unified", "Broken", geojson)
        for geojson in ("", "{", geometries[0][:-9], '{"type": "Polygon"}')
    ]
    return {
        "sold_records": rng.sample(sold, len(sold)),
        "listing_records": rng.sample(listings, len(listings)),
        "extract_files": files,
        "extract_lines": rng.sample(lines, len(lines)),
        "weekly_rates": _make_rates(rng),
        "district_features": [
            dict(
                zip(
                    TABLE_COLUMNS["district_features"],
                    (feature_id, *feature),
                    strict=True,
                )
            )
            for feature_id, feature in enumerate(features)
        ],
        "district_files": [
            {
                "file_name": "degrees 100%.geojson",
                "geojson_text": feature_collection(DISTRICTS),
            },
            {
                "file_name": "metres.geojson",
                "geojson_text": feature_collection(
                    mercator_districts, "urn:ogc:def:crs:EPSG::3857"
                ),
            },
            {
                "file_name": "albers.geojson",
                "geojson_text": feature_collection(DISTRICTS[:2], "EPSG:3310"),
            },
            {"file_name": "empty.geojson", "geojson_text": feature_collection([])},
            {
                "file_name": "cut.geojson",
                "geojson_text": feature_collection(DISTRICTS)[:-400],
            },
        ],
    }


def _make_record(rng, index, keys=250):
    def maybe_replace(default, edge_cases, probability=0.12):
        return rng.choice(edge_cases) if rng.random() < probability else default

    closed_at = datetime(2024, 1, 1) + timedelta(
        days=rng.randrange(900), seconds=rng.choice([0, 0, 3600, 82_801])
    )
    contracted_at = closed_at - timedelta(
        days=rng.randrange(-3, 45), hours=rng.choice([0, 0, 5])
    )
    listed_at = contracted_at - timedelta(days=rng.randrange(-3, 90))
    area = rng.randrange(700, 3200)
    price = round(area * rng.lognormvariate(6, 0.4), -3)
    uniform_point = (
        f"{rng.uniform(-120.1, -117.5):.5f}",
        f"{rng.uniform(34.9, 36.1):.5f}",
    )
    clustered_point = f"{rng.gauss(-119.5, 0.012):.5f}", f"{rng.gauss(35.6, 0.012):.5f}"
    longitude, latitude = maybe_replace(
        rng.choice([uniform_point, clustered_point, ("-119.5", "35.6")]),
        EDGE_CASE_POINTS,
    )
    return {
        "row_id": (index - 20) * 1_000_003,
        "extract_month": maybe_replace(
            f"{closed_at + timedelta(days=rng.randrange(70)):%Y%m}",
            ["202413", "", "2026"],
            0.03,
        ),
        "listing_key": maybe_replace(
            maybe_replace(f"K{rng.randrange(keys)}", ["K0"], 0.33),
            [None, "", " K1", "k1"],
            0.05,
        ),
        "property_type": maybe_replace("Residential", EDGE_CASE_PROPERTY_TYPES),
        "county_or_parish": maybe_replace(
            rng.choice(["Alder", "Birch", "Cedar"]), EDGE_CASE_TEXT[:-1]
        ),
        "close_date": maybe_replace(
            str(closed_at).removesuffix(" 00:00:00"), EDGE_CASE_DATES
        ),
        "purchase_contract_date": maybe_replace(
            contracted_at.isoformat(), EDGE_CASE_DATES
        ),
        "listing_contract_date": maybe_replace(str(listed_at.date()), EDGE_CASE_DATES),
        "contract_status_change_date": maybe_replace(
            str(closed_at.date()), EDGE_CASE_DATES
        ),
        "standard_status": rng.choice(
            ["Active", "Pending", "Closed", "Closed", "active", None]
        ),
        "close_price": maybe_replace(str(price), EDGE_CASE_NUMBERS),
        "list_price": maybe_replace(
            rng.choice([str(price), "500000", "5e5"]), EDGE_CASE_NUMBERS
        ),
        "original_list_price": maybe_replace(
            str(price + 8000 * rng.randrange(-3, 5)), EDGE_CASE_NUMBERS
        ),
        "living_area": maybe_replace(str(area), EDGE_CASE_NUMBERS),
        "lot_size_acres": maybe_replace("0.25", EDGE_CASE_NUMBERS),
        "bedrooms_total": maybe_replace(str(area // 600), EDGE_CASE_NUMBERS),
        "bathrooms_total_integer": maybe_replace(
            "2", [" 3 ", "+1", "-1", "9223372036854775807"]
        ),
        "days_on_market": maybe_replace(
            str(round(rng.expovariate(1 / 30))), EDGE_CASE_NUMBERS
        ),
        "year_built": maybe_replace("1990", ["9223372036854775808"]),
        "latitude": latitude,
        "longitude": longitude,
        "list_agent_email": f"agent{index}@example.com",
        "unparsed_address": maybe_replace(
            rng.choice([str.upper, str.lower])(f"{rng.randrange(200)} Élm St"),
            EDGE_CASE_TEXT,
        ),
        "property_sub_type": rng.choice(["House", "Flat", None]),
        "city": rng.choice(["Ash", "Ash", "Beech", "ash", "", None]),
        "postal_code": rng.choice(["90001", "90001-1234", " 90002", "9000", "", None]),
        "parcel_number": maybe_replace(
            rng.choice(["1-{}", "1{} "]).format(rng.randrange(220)),
            [None, "", "--", "K1"],
        ),
        "list_office_name": maybe_replace(
            f"Office {rng.randrange(14)}", [*EDGE_CASE_TEXT, " OFFICE 1"], 0.3
        ),
        "garage_spaces": maybe_replace("2", ["1.5", " 1e1"]),
        "pool_private_yn": rng.choice(["True", "false", " TRUE ", None]),
        "public_remarks": maybe_replace(None, EDGE_CASE_TEXT, 0.3),
        "tax_annual_amount": maybe_replace(None, ["1", "1e999"]),
    }


def _make_rates(rng):
    weeks = [datetime(2023, 6, 1) + timedelta(weeks=week) for week in range(165)]
    rates = [
        (str(week.date()), str(6 + rng.randrange(16) / 8))
        for week in weeks
        if f"{week:%Y%m}" != "202312"
    ]
    rates += [
        ("2024-03-07", "."),
        ("2024-03-07", "6.10%"),
        (None, "7"),
        ("2024-02-30", "7"),
        ("2024-03-07", "7"),
    ]
    rates += [("2024-05-02 12:00:00", "0"), ("2024-05-02 18:00:00", "5"), rates[40]]
    return [{"observation_date": date, "rate_percent": rate} for date, rate in rates]


def _extracts(rng):
    sold_columns = list(TABLE_COLUMNS["sold_records"][2:])
    listing_columns = list(TABLE_COLUMNS["listing_records"][2:])
    column_subset = [
        name for name in sold_columns if name not in ("city", "year_built", "latitude")
    ]
    file_specs = {
        "Sold202401.csv": (sold_columns, 25),
        "Sold202402.csv": (
            [
                *rng.sample(sold_columns, len(sold_columns)),
                "virtual_tour_yn",
                "odd.name",
                "City",
            ],
            25,
        ),
        "Sold202402_filled.csv": ([*sold_columns, "a", "b"], 9),
        "Sold202403_filled.csv": ([*column_subset, "latitude", "city"], 25),
        "Sold202404.csv": (sold_columns, 0),
        "Sold202404_filled.csv": ([*sold_columns, "a", "b"], 7),
        "Sold202312.csv": (sold_columns, 3),
        "Sold202405 copy.csv": (sold_columns, 3),
        "sold202406.csv": (sold_columns, 3),
        "Listing202401.csv": (listing_columns, 25),
        "Listing202402.csv": ([*reversed(listing_columns[:3]), "extract_month"], 12),
        "Listing202403_filled.csv": (listing_columns, 3),
    }
    files, raw_lines = [], [(999, "a line,of no file")]
    for file_id, (name, (header, num_records)) in enumerate(file_specs.items()):
        files.append(
            {"file_id": file_id, "file_name": name, "header_line": ",".join(header)}
        )
        for index in range(num_records):
            record = {
                **_make_record(rng, index),
                "close_date": "2024-03-10",
                "virtual_tour_yn": "Y",
                "City": "Other",
            }
            values = [record.get(column) for column in header]
            truncated = (
                values[: len(values) - 2] if "close_date" not in header[-2:] else values
            )
            values = rng.choice(
                [values, values, values, truncated, [*values, "surplus"]]
            )
            raw_lines.append(
                (
                    file_id,
                    csv_line(values, rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])),
                )
            )
        if num_records:
            raw_lines += [
                (file_id, ""),
                (file_id, " "),
                (file_id, '""'),
                (file_id, ",,"),
                raw_lines[-1],
            ]
    lines = [
        {"line_id": 7 * index, "file_id": source_file_id, "line_text": text}
        for index, (source_file_id, text) in enumerate(raw_lines)
    ]
    return files, lines
