"""Small input tables covering edge cases. All names, records and malformed text are synthetic."""

import json
import random
from datetime import datetime, timedelta

TEXTS = [
    None,
    "",
    " ",
    " padded ",
    'say "hi", twice',
    "line\nbreak",
    "cr\r\nlf",
    "back\\slash\\",
    "\\N",
    "Zoë 😀",
    "#1",
]
START = datetime(2024, 3, 9, 22, 0)

AGENTS = [
    *[
        None,
        "",
        " ",
        "Ada Vale",
        "ada  vale ",
        "Ada Vala",
        "Ada Val",
        "Ava Val",
        "Zoë",
        "Zoe\u0308",
        "Zo😀",
    ],
    *[
        "007",
        "7",
        "a/b=c",
        "50%41",
        'Bo "B", Jr',
        "O'Neil",
        "two\nlines",
        "_x",
        "[x]*",
        "null",
    ],
    *["Lóng ${name} 'it\\s' 😀/" * 14, "%" * 80, "%" * 81],
]
DURATIONS = [
    *[
        "0:00:00",
        "0:30:00",
        "00:59:59",
        "1:00:00",
        "1:30:00",
        "1:30:01",
        "2:30:00",
        "9:05:07",
        "23:59:59",
    ]
    * 3,
    *[
        None,
        "",
        "24:00:00",
        "005:00:00",
        "120:00:01",
        "1000:00:00",
        "1:60:00",
        "1:0:00",
        " 1:00:00",
        "1:00:00\n",
    ],
    *["-1:00:00", "١:00:00"],
]
LOGIN_DATES = [
    *["9-Mar-24", "09-MAR-24", "10-mar-24", "11-Mar-24", "29-Feb-24", "31-Dec-99"] * 4,
    *[
        None,
        "",
        "29-Feb-23",
        "0-Jan-24",
        "1-Sept-24",
        "1-Foo-24",
        "1-Jan-2024",
        "1-Jan-24 ",
    ],
    *["9 mar 24", "2024-03-09", "2024-3-9", "2023-02-29"],
]
REPORT_DATES = [
    *["1/1/2024", "1/7/2024", "01/08/2024", "1/22/2024", "2/29/2024", "3/10/2024"] * 4,
    *[
        None,
        "",
        "13/1/2024",
        "2/30/2024",
        "1/1/24",
        "1/1/0000",
        " 1/1/2024",
        "2024-01-13",
        "13/13/2024",
    ],
]

_PROPERTIES = {
    "Order Number": {"type": "number"},
    "Order Date": {"type": "string"},
    "Item Name": {"type": "string"},
    "Quantity": {"type": "number"},
    "Product Price": {"type": "number"},
    "Total products": {"type": "number"},
}


def schema_text(without=(), is_open=False):
    properties = {
        name: definition
        for name, definition in _PROPERTIES.items()
        if name not in without
    }
    return json.dumps(
        {"type": "object", "properties": properties, "additionalProperties": is_open}
    )


REGISTRY = [
    (3_000_000_000, "takeaway-value", 10, schema_text()),
    (11, "takeaway-value", 1, schema_text(without=["Total products"])),
    (
        3_000_000_001,
        "takeaway-value",
        2,
        schema_text(without=["Quantity"], is_open=True),
    ),
    (13, "takeaway-key", 40, '{"type": "string"}'),
]

EDGE_CASE_PAYLOADS = [
    *[
        "{}",
        " {\n} ",
        "[]",
        "5",
        "null",
        '"text"',
        "true",
        " ",
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{},1]",
    ],
    *[
        "\ufeff{}",
        '{"Quantity":1,}',
        "{'Quantity':1}",
        '{"Quantity":NaN}',
        '{"Quantity":01}',
        '{"Quantity":1.}',
    ],
    *[
        '{"Quantity":"1"}',
        '{"Quantity":null}',
        '{"Quantity":true}',
        '{"Quantity":[1]}',
        '{"Item Name":5}',
    ],
    *[
        '{"quantity":1}',
        '{"Note":null,"Quantity":"x"}',
        '{"Item Name":"raw\ttab"}',
        '{"Item Name":"\\x"}',
    ],
    *[
        '{"Quantity":"x","Quantity":2}',
        '{"Quantity":2,"Quantity":"x"}',
        '{"Item Name":{"a":1,"a":2}}',
    ],
    *[
        '{"Qu\\u0061ntity":1e2,"Item Name":"\\u00e9\\ud83d\\ude00"}',
        '{"Order Number":9007199254740992}',
    ],
    *[
        '{"Order Number":1e300}',
        '{"Order Number":-3.0,"Product Price":0.1234567890123456789012345}',
    ],
]


def frame_bytes(payload):
    return b"\x00\x00\x00\x00\x0b" + payload.encode()


def order_value(
    number=1, date="09/03/2024 22:00", item="Soup", quantity=1, price=2.5, total=2
):
    fields = zip(_PROPERTIES, (number, date, item, quantity, price, total))
    return frame_bytes(
        json.dumps({name: value for name, value in fields if value is not None})
    )


def sales_line(order=1, line=1, sales="10.5", city="Arden", quantity="2", postal="123"):
    return f"{order},{quantity},5.25,{line},{sales},Open,1,2,2020,Vans,7,V1,555,{city},,{postal},Norr,NA,Vale,Ada,Small"


def entry(
    song,
    artists=("a1",),
    album="b1",
    name=None,
    popularity=50,
    added="2024-03-10T02:30:00Z",
    released="2020",
):
    """Build a playlist entry. Pass ``...`` as an artist to produce a null array element."""
    return {
        "added_at": added,
        "track": {
            "id": song,
            "name": name,
            "duration_ms": 1000,
            "popularity": popularity,
            "external_urls": {"web": f"https://music.example/track/{song}"},
            "artists": [
                None if artist is ... else {"id": artist, "name": name, "href": None}
                for artist in artists
            ],
            "album": {
                "id": album,
                "name": name,
                "release_date": released,
                "total_tracks": 9,
                "external_urls": None,
                "artists": [{"id": f"lead-{album}"}, {"id": "a1"}] if album else [],
            },
        },
    }


def make_playlist_body(*items):
    return json.dumps(
        {
            "external_urls": {"web": "https://music.example/playlist/p1"},
            "tracks": {"items": items},
        }
    )


def generate_all_tables():
    rng = random.Random(7)
    return {
        "agent_logins": _generate_rows(
            rng,
            400,
            [None, 1, 2, 2**40],
            AGENTS,
            LOGIN_DATES,
            DURATIONS,
            DURATIONS,
            DURATIONS,
        ),
        "agent_performance": _generate_agent_performance(rng),
        "sales_orders": _generate_sales_orders(rng),
        "sales_csv_lines": _generate_sales_lines(),
        "takeaway_orders": _generate_takeaway_orders(rng),
        "order_topic": _generate_topic_records(rng),
        "schema_registry": REGISTRY,
        "playlist_snapshots": _generate_snapshots(rng),
        "playlist_files": _generate_playlist_files(rng),
    }


def _generate_rows(rng, num_rows, *column_choices):
    """Generate rows by sampling each column's choices, then append duplicates of the first five rows."""
    rows = [
        tuple(rng.choice(choices) for choices in column_choices)
        for _ in range(num_rows)
    ]
    return rows + rows[:5]


def _generate_agent_performance(rng):
    names = [*AGENTS[:-4], "Only Reports"]
    ratings = [None, 0.0, 3.5, 4.0, 4.5, 4.75, 5.0, 7.5]
    rows = _generate_rows(
        rng,
        200,
        [None, 1, 2],
        REPORT_DATES,
        names,
        [None, -1, 0, 3, 9],
        DURATIONS,
        DURATIONS,
        ratings,
        [None, 0, 2],
    )
    boundary_rows = [
        (9, "1/1/2024", f"Rated {rating}", 1, "0:01:00", "0:09:00", rating, None)
        for rating in ratings
    ]
    return rows + boundary_rows


def _generate_sales_orders(rng):
    amounts = [None, -40.0, 0.0, 10.25, 40.0, 99.5]
    numbers = [None, -1, 1, 2]
    column_choices = [
        *[
            [None, *range(12)],
            [None, -3, 5, 2**31 - 1],
            amounts,
            numbers,
            amounts,
            TEXTS,
            numbers,
            numbers,
        ],
        *[
            [None, 2019, 2020, 2022],
            [None, "Vans", "vans"],
            numbers,
            TEXTS,
            TEXTS,
            TEXTS,
            TEXTS,
            numbers,
        ],
        *[
            [None, "", "Norr", "Sud"],
            [None, "NA"],
            TEXTS,
            TEXTS,
            [None, "Small", "Medium", "Large", "small"],
        ],
    ]
    null_amounts_row = (
        99,
        None,
        None,
        1,
        None,
        None,
        4,
        12,
        2018,
        *[None] * 7,
        "Unpaid",
        *[None] * 4,
    )
    return [*_generate_rows(rng, 300, *column_choices), null_amounts_row, (None,) * 21]


def _generate_sales_lines():
    edge_case_numbers = [
        "",
        "+1",
        " 1",
        "1.",
        ".5",
        "1e3",
        "NaN",
        "-0",
        "007",
        "2147483648",
        '"3"',
        '""',
        "1.0",
        "١",
    ]
    long_name = '"' + "x" * 9000 + '"'
    edge_case_cities = [
        '"Arden, Upper"',
        '"He said ""go"""',
        '"open',
        'mid"dle',
        '"closed"late',
        " Zoë 😀 ",
        long_name,
    ]
    files = {
        "a.csv": [
            *[
                "header",
                sales_line(1, 1),
                "",
                " ",
                "header",
                "1,2",
                sales_line(2, 1) + ",extra",
                "," * 20,
            ],
            *[
                sales_line(20 + n, quantity=number)
                for n, number in enumerate(edge_case_numbers)
            ],
            *[
                sales_line(40 + n, sales=number)
                for n, number in enumerate(edge_case_numbers)
            ],
            *[sales_line(60 + n, city=city) for n, city in enumerate(edge_case_cities)],
            *[
                sales_line(2**63),
                sales_line(3, ""),
                sales_line(4, 2, postal="EC2 5NT"),
                "",
            ],
        ],
        "b.csv": [
            "",
            sales_line(1, 1, "11"),
            sales_line(1, 1, "12"),
            sales_line(5, -1, ""),
        ],
        "_c/odd name.csv.gz": [sales_line(6, 1), sales_line(1, 1, "13")],
        "header only.csv": ["header"],
    }
    return [
        (name, line_number, text)
        for name, lines in files.items()
        for line_number, text in enumerate(lines, 1)
    ]


def _generate_order_dates():
    valid_dates = [
        f"{START - timedelta(minutes=minutes):%d/%m/%Y %H:%M}"
        for minutes in (0, 10, 11, -270, 600, 30_000)
    ]
    invalid_dates = [
        None,
        "",
        "9/3/2024 22:00",
        "30/02/2024 10:00",
        "09/03/2024 24:00",
        "09/03/0000 10:00",
    ]
    return valid_dates * 4 + invalid_dates


def _generate_takeaway_orders(rng):
    numbers = [
        *["1", "2", "0.5", "-1", "007", "2.50"] * 4,
        None,
        "",
        "1e2",
        " 1",
        "1.",
        "two",
    ]
    return _generate_rows(
        rng,
        300,
        [None, *range(25)],
        _generate_order_dates(),
        TEXTS,
        numbers,
        numbers,
        [None, 1, 3],
    ) + [(None,) * 6]


def _generate_topic_records(rng):
    orders = _generate_rows(
        rng,
        250,
        [None, 2.5, *range(5, 40)],
        _generate_order_dates(),
        TEXTS,
        *[[None, -1, 0.5, 2, 7]] * 3,
    )
    keys = [
        None,
        None,
        b"",
        b"\xff",
        b"reused",
        *(f"key-{number}".encode() for number in range(40)),
    ]
    messages = [(rng.choice(keys), order_value(*order)) for order in orders]
    messages += rng.choices(messages, k=60) + [(None, order_value())] * 2
    edge_case_values = [
        None,
        b"",
        b"\x00",
        frame_bytes(""),
        b'{"Quantity":3}',
        b"\x01\x00\x00\x00\x0b{}",
    ]
    edge_case_values += [
        frame_bytes('{"Item Name":"') + b'\xc3("}',
        *map(frame_bytes, EDGE_CASE_PAYLOADS),
    ]
    messages += [(b"odd", value) for value in edge_case_values]
    return [
        (
            offset * 2,
            rng.randrange(3),
            START + timedelta(minutes=rng.randrange(12)),
            key,
            value,
        )
        for offset, (key, value) in enumerate(messages)
    ]


def _entries(rng):
    artist_lists = [
        [],
        [...],
        [None],
        ["a1"],
        ["a1", "a1"],
        ["a2", ..., "a3"],
        ["a3", "a4", ""],
        ["lead-b1"],
        ["Zoë", "😀"],
    ]
    added_timestamps = [
        None,
        "",
        "2024-03-10T02:30:00Z",
        "2024-02-30T00:00:00Z",
        "2024-03-10 02:30:00",
        "2024-03-10T24:00:00Z",
    ]
    release_dates = [
        None,
        "",
        "1999",
        "1999-05",
        "1999-05-06",
        "0000",
        "1999-13",
        "1999-5",
        "1999-02-30",
        "0001",
    ]
    song_ids = [None, "", *(f"s{number}" for number in range(8))]
    album_ids = [None, "", *(f"b{number}" for number in range(30))]
    rows = _generate_rows(
        rng,
        rng.randrange(1, 12),
        song_ids,
        artist_lists,
        album_ids,
        TEXTS,
        [None, 1, 2],
        added_timestamps,
        release_dates,
    )
    incomplete_entries = [
        None,
        {"added_at": None, "track": None},
        {"track": {"id": "s1"}},
    ]
    return [entry(*row) for row in rows] + rng.sample(
        incomplete_entries, rng.randrange(3)
    )


def _generate_snapshots(rng):
    track_lists = [{"items": _entries(rng)} for _ in range(50)]
    track_lists += [None, {"items": None}, {"items": []}] * 4 + track_lists[:6]
    rng.shuffle(track_lists)
    fetches = [
        (
            f"p{rng.randrange(20)}",
            START + timedelta(hours=12 * rng.randrange(9)),
            tracks,
        )
        for tracks in track_lists
    ]
    duplicate_playlists = [
        (f"copy{number}", START, {"items": [entry("s1"), entry("s2")]})
        for number in range(3)
    ]
    return [
        (fetch_id, *fetch)
        for fetch_id, fetch in enumerate(fetches + duplicate_playlists)
    ]


def _generate_playlist_files(rng):
    bodies = [make_playlist_body(*_entries(rng)) for _ in range(12)]
    sentinel_body = make_playlist_body(entry("only-in-broken-files"))
    bodies += [
        bodies[0],
        json.dumps(json.loads(bodies[1]), indent=2),
        make_playlist_body(),
        '{"tracks":null}',
        "{}",
    ]
    bodies += [
        "",
        " ",
        "null",
        "<html>",
        sentinel_body[:-1],
        sentinel_body + "x",
        sentinel_body + sentinel_body,
        f"{sentinel_body},{sentinel_body}",
        f"[{sentinel_body}]",
        sentinel_body + "]",
    ]
    bodies += [
        sentinel_body.replace('"', "'"),
        sentinel_body.replace("1000", "NaN"),
        sentinel_body[:-1] + ',"unused":[1,]}',
        "\ufeff" + sentinel_body,
    ]
    files = {f"f{number}.json": body for number, body in enumerate(bodies)}
    files |= {name: sentinel_body for name in ("upper.JSON", "part.json.tmp", "json")}
    files |= {
        name: make_playlist_body(entry(name))
        for name in ("_hidden.json", "a b:c[1]%20.json", "sub/f0.json", ".json")
    }
    files |= {
        name: make_playlist_body(entry(name))
        for name in ("../up.json", "x" * 300 + ".json", "Zoë 12:00:00.5.json")
    }
    return [
        (f"raw/to_process/{name}", START + timedelta(hours=rng.randrange(4)), body)
        for name, body in files.items()
    ]
