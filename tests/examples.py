"""A small sensor network with hand-computed expected results. The files and their data quality issues are synthetic."""

from datetime import datetime

from sensorlake.model import FACTS
from sensorlake.operators.facts import union_facts
from sensorlake.sources.boundaries import BOUNDARY_SCHEMA
from tests.support import create_df

BASE_HEADER = "sensor_id;sensor_type;location;lat;lon;timestamp"

FILES = {
    # Hour and valid-range boundaries, a non-numeric value, and an empty column that is ignored.
    "2023-04-08_dust_sensor_10.csv": f"""{BASE_HEADER};P1;extra;P2
10;DUST;328;50.125;8.625;2023-04-08T00:05:00;10;;4
10;DUST;328;50.125;8.625;2023-04-08T00:59:59;20;;6
10;DUST;328;50.125;8.625;2023-04-08T01:00:00;1000;;0
10;DUST;328;50.125;8.625;2023-04-08T01:10:00;1000.5;;3
10;DUST;328;50.125;8.625;2023-04-08T02:10:00;unavailable;;3
""",
    # Negative temperatures, an out-of-range pressure that invalidates its whole row, a UTC offset, and CRLF.
    "2023-04-08_air_sensor_11.csv": f"""{BASE_HEADER};pressure;temperature;humidity\r
11;AIR;328;50.125;8.625;2023-04-08T00:10:00;100000;-4;80\r
11;AIR;328;50.125;8.625;2023-04-08T02:40:00+02:00;100200;-2;90\r
\r
11;AIR;328;50.125;8.625;2023-04-08T01:10:00;79999;5;50\r
11;AIR;328;50.125;8.625;2023-04-08T03:10:00;120000;60;100\r
""",
    "2023-04-10_air_sensor_12_indoor.csv": f"{BASE_HEADER};temperature;humidity\n12;AIR;329;51;7;2023-04-10T12:30:00;21.5;40",
    # The coordinates are outside every boundary, so the sensor is registered but its fact is an orphan.
    "2023-04-08_dust_sensor_13.csv": f"{BASE_HEADER};P1;P2\n13;DUST;330;0.0;0.0;2023-04-08T05:00:00;7;3\n",
    "2023-04-08_dust_sensor_14.csv": "sensor_id;sensor_type;location;lon;timestamp;P1\n14;DUST;331;8;2023-04-08;7\n",
    "2023-04-08_dust_sensor_15.csv": "",
}

FACT_ROWS = [
    ("concentration", 328, 72456, 10, None, None, None, 15.0, 5.0),
    ("concentration", 328, 72457, 10, None, None, None, 1000.0, 0.0),
    ("temperature", 328, 72456, 11, -3.0, 85.0, 100100.0, None, None),
    ("temperature", 328, 72459, 11, 60.0, 100.0, 120000.0, None, None),
    ("temperature", 329, 72516, 12, 21.5, 40.0, None, None, None),
]
SENSOR_ROWS = [
    (10, "DUST", False),
    (11, "AIR", False),
    (12, "AIR", True),
    (13, "DUST", False),
]
LOCATION_ROWS = [
    (
        328,
        50.125,
        8.625,
        'Frankfurt, "Main"',
        "Germany",
        "Hesse",
        "06001",
        "de",
        "Europe/Berlin",
    ),
    (329, 51.0, 7.0, "", "Germany", "", None, "de", None),
]
HOUR_ROWS = [
    *(
        (72456 + hour, datetime(2023, 4, 8, hour), 2023, 4, 5, True)
        for hour in (0, 1, 3, 5)
    ),
    (72516, datetime(2023, 4, 10, 12), 2023, 4, 0, False),
]
WAREHOUSE = {
    "dim_sensor": SENSOR_ROWS,
    "dim_location": LOCATION_ROWS,
    "dim_time": HOUR_ROWS,
    "fact_concentration": [
        row[1:4] + row[7:] for row in FACT_ROWS if row[0] == "concentration"
    ],
    "fact_temperature": [row[1:7] for row in FACT_ROWS if row[0] == "temperature"],
}


def make_rectangle(west: float, south: float, east: float, north: float) -> list[dict]:
    return [
        {"lon": lon, "lat": lat}
        for lon, lat in ((west, south), (east, south), (east, north), (west, north))
    ]


def boundaries(spark):
    country = {"country": "Germany", "country_code": "de"}
    city = {
        **country,
        "city": 'Frankfurt, "Main"',
        "state": "Hesse",
        "postcode": "06001",
    }
    timezone = {"timezone": "Europe/Berlin"}
    areas = [
        {
            "area_id": 1,
            "layer": "address",
            "priority": 40,
            "rings": [make_rectangle(6, 47, 15, 55)],
            "address": country,
        },
        {
            "area_id": 2,
            "layer": "address",
            "priority": 10,
            "rings": [make_rectangle(8.5, 50, 8.8, 50.2)],
            "address": city,
        },
        {
            "area_id": 3,
            "layer": "timezone",
            "priority": 10,
            "rings": [make_rectangle(8, 47, 15, 55)],
            **timezone,
        },
    ]
    return create_df(spark, BOUNDARY_SCHEMA, areas)


def files(spark, file_contents=None):
    return create_df(
        spark,
        "file_name string, csv_text string",
        (FILES if file_contents is None else file_contents).items(),
    )


def make_dust_csv(
    sensor_id: int,
    location_id: int,
    *readings: tuple[str, float],
    point: str = "50.125;8.625",
) -> str:
    return "\n".join(
        [
            f"{BASE_HEADER};P1",
            *(
                f"{sensor_id};DUST;{location_id};{point};{ts};{value}"
                for ts, value in readings
            ),
        ]
    )


def read_stored_facts(lake):
    star = lake.warehouse.star()
    return union_facts({spec: star[spec] for spec in FACTS})
