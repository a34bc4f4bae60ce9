"""Small raw tables that cover edge cases.

All data is synthetic, including the names, tax IDs, card numbers, passwords and deliberately
malformed JSON. Rows are random combinations of the values below, generated with a fixed seed.
"""

import json
import math
import random
from datetime import datetime, timedelta

from marmita.domain.lifecycle import STAGES
from marmita.domain.schemas import (
    CREDIT_CARD_RECORD,
    MERCHANT_CONTRACT_RECORD,
    MERCHANT_PROFILE_RECORD,
    PAYMENT_DOCUMENT,
    BATCH_TIMESTAMP_COLUMN,
    USER_DOCUMENT,
)

_random = random.Random(7)
_pick = _random.choice

_TEXTS = [
    None,
    "",
    " padded ",
    "Ana",
    "ana",
    "São João",
    'a "quote" \\',
    "two\nlines\r",
    "😀" * 100,
    "é" * 101,
]
_NAMES = ["Ana", "Ana", "ÉLIO DA SILVA", "İpek", "ΝΙΚΟΣ", "", None]
_AMOUNTS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    1e17,
    -0.005,
    0.0,
    0.125,
    1.005,
    -7.5,
    12.34,
    12.34,
    40.0,
    72.0,
    99.0,
]
_DATES = [
    "1990-05-17",
    "1990-05-17",
    "2024-02-29",
    "0001-01-01",
    "2023-02-29",
    "1990-5-17",
    "1990-05-17\n",
    "",
    None,
]
# 02:30 on 10 March 2024 does not exist in the test session's time zone.
_VALID_TIMESTAMPS = [
    "2024-03-10 02:30:00",
    "2024-03-10 02:30:00.000",
    "2024-03-10 03:30:00",
    "2024-06-30 23:30:00.5",
    "2024-07-01 00:30:00.500000",
    "2024-11-29 08:59:59.999999",
    "2024-11-29 09:00:00",
    "2024-11-29 23:59:59",
    "2024-11-30 03:00:00",
    "2024-12-02 10:00:00.120",
    "2018-11-30 12:00:00",
    "2018-12-01 08:00:00",
    "1969-12-31 23:59:59.9",
]
_INVALID_TIMESTAMPS = [
    "",
    "2024-02-30 10:00:00",
    "2024-01-01T10:00:00",
    "2024-01-01 24:00:00",
    "2024-01-01 10:00:00Z",
]
_BATCH_TIMESTAMPS = _VALID_TIMESTAMPS + _INVALID_TIMESTAMPS[1:3]
_TIMESTAMPS = [*_VALID_TIMESTAMPS, *_INVALID_TIMESTAMPS, None]
_TIMES_OF_DAY = ["10:00 AM"] * 6 + [
    "12:00 AM",
    "12:30 PM",
    "00:30 AM",
    "9:00 AM",
    "13:00 PM",
    None,
]
_CPFS = [
    "111.444.777-35",
    "11144477735",
    "111.444.777-36",
    "000.000.000-00",
    "111 444 777 35",
    "123.456.789-09",
    None,
]
_CNPJS = [
    "11.222.333/0001-81",
    "11222333000181",
    "11.222.333/0001-80",
    "00.000.000/0000-00",
    "é",
    "",
    None,
]
_PHONES = ["+55 00 91234-5678", "00000-0000", None]
_LICENCES = ["AB123456", "AB123456", "ab123456", "PENDING", "", None]
_UUIDS = ["0f8fad5b-d9cb-469f-a165-70867728950e"] * 4 + [
    "7C9E6679-7425-40DE-944B-E07FC1F90AE7",
    "broken",
    None,
]
_IDS = [None, -(2**63), 2**63 - 1, *range(25)]
_ID_ARRAYS = [None, [], [None], [1, None, 2**62]]
_ASSETS = ["bitcoin"] * 6 + ["Bitcoin", "a.b", "moeda nova", "é*~/&", "", None]

_JSON_VALUES = [
    "null",
    "true",
    "7",
    "-7.25",
    "7.0",
    "1e2",
    '"7"',
    '"caf\\u00e9\\n"',
    "[]",
    '[1,"2"]',
    '{"a":1}',
]
_VALID_JSON_BY_TYPE = {
    "string": [
        '"a"',
        '"b"',
        '"Completed"',
        '"2024-02-29"',
        '"2024-03-10 02:30:00"',
        '"007"',
        '""',
    ],
    "bigint": ["1", "2", "3", "-9007199254740993"],
    "double": ["12.5", "3", "1.005", "2.5e-3"],
    "boolean": ["true", "false"],
    "array<bigint>": ["[1, 2, 3]", "[]"],
}
_INVALID_JSON_OBJECTS = [
    "",
    " ",
    "null",
    "[]",
    '"text"',
    "<html>",
    '{"a": 1',
    '{"a": 1} x',
    '{"a": 1}{"b": 2}',
    "{'a': 1}",
]


def _generate_rows(count: int, **choices: list) -> list[dict]:
    return [
        {name: _pick(values) for name, values in choices.items()} for _ in range(count)
    ]


def _generate_versioned_rows(count: int, **choices: list) -> list[dict]:
    """Generate rows with a batch timestamp and a unique ``seq`` that is independent of row order."""
    seq_values = _random.sample(range(-(10**12), 10**12), count)
    return [
        row | {"seq": seq}
        for row, seq in zip(
            _generate_rows(
                count, **choices, **{BATCH_TIMESTAMP_COLUMN: _BATCH_TIMESTAMPS}
            ),
            seq_values,
        )
    ]


def _with_duplicates(rows: list[dict]) -> list[dict]:
    return rows + _random.choices(rows, k=10) + [rows[0]] * (len(rows) // 2)


def _generate_json_object(members: dict[str, str]) -> str:
    entries = [
        f"{json.dumps(key)}: {value}"
        for key, value in members.items()
        if _random.random() < 0.9
    ]
    return (
        "{" + _pick([", ", ",\n  "]).join(_random.sample(entries, len(entries))) + "}"
    )


def _generate_json_record(fields: dict[str, str], **overrides: str) -> str:
    members = {
        key: _pick(
            _VALID_JSON_BY_TYPE[data_type] if _random.random() < 0.8 else _JSON_VALUES
        )
        for key, data_type in fields.items()
    }
    extra_key = _pick(["extra", "Extra", "CITY", "a.b `c`", "", "position"])
    return _generate_json_object(members | overrides | {extra_key: _pick(_JSON_VALUES)})


def _generate_documents() -> list[dict]:
    ids = [
        '{"$oid": "65E11A801A9D0C7F3B2A9F01"}',
        '{"$oid": "65e1"}',
        '{"$oid": 123456789012345678901234}',
        '"x"',
    ]
    dates = [
        '{"$date": "2024-03-10T02:30:00.12Z"}',
        '{"$date": "2024-03-10T02:30:00"}',
        '{"$date": "2024-03-10T02:30:00.1234Z"}',
        '{"$date": {"$numberLong": "-1001"}}',
        '{"$date": {"$numberLong": -1001}}',
        '{"$date": {"$numberLong": "253402300800000"}}',
        '{"$date": 1000}',
        '"2024-03-10T02:30:00Z"',
    ]
    schemas = {
        "users": USER_DOCUMENT,
        "payments": PAYMENT_DOCUMENT,
        "Users": USER_DOCUMENT,
    }
    docs = [(name, text) for name in schemas for text in (*_INVALID_JSON_OBJECTS, "{}")]
    for name, fields in schemas.items():
        docs += [
            (
                name,
                _generate_json_record(
                    fields, _id=_pick(ids), last_access_time=_pick(dates)
                ),
            )
            for _ in range(40)
        ]
    return [
        {"seq": -seq, "collection_name": name, "doc": doc}
        for seq, (name, doc) in enumerate(docs)
    ]


def _generate_uploads() -> list[tuple[str, str]]:
    schemas_by_folder = {
        "mssql/credit_card": CREDIT_CARD_RECORD,
        "kafka/merchants": MERCHANT_PROFILE_RECORD,
        "salesforce/merchants": MERCHANT_CONTRACT_RECORD,
    }
    invalid_names = [
        "2024_02_30_00_00_00.json",
        "2024_01_01_00_00_00.json.tmp",
        "old/2024_01_01_00_00_00.json",
        "notes.json",
    ]
    files = [
        ("landing//merchants/2024_01_01_00_00_00.json", "[{}]"),
        ("readme.txt", "olá"),
    ]
    for folder, fields in schemas_by_folder.items():
        arrays = [
            "[" + ",".join(_generate_json_record(fields) for _ in range(5)) + "]\n"
            for _ in range(4)
        ]
        unmatched_merchant = f'[{{"merchant_id": {len(files)}00}}]'
        payloads = [
            *arrays,
            arrays[0],
            arrays[0],
            unmatched_merchant,
            "[{}]",
            "[{}, 1]",
            "[{}, null]",
            "[{}]]",
            *_INVALID_JSON_OBJECTS,
        ]
        files += [
            (f"landing/{folder}/2024_03_10_02_{59 - n:02d}_00.json", payload)
            for n, payload in enumerate(payloads)
        ]
        files += [(f"landing/{folder}/{name}", arrays[0]) for name in invalid_names]
    return files


def _generate_responses() -> list[dict]:
    prices = [
        "40000",
        "40000.01",
        "50000",
        "7.2e4",
        "72000.01",
        "75000",
        "75000.01",
        '"80000"',
        "null",
        "true",
    ]
    epoch_seconds = ["1728507210", "-1", "253402300800", "1.5", '"1"']
    people = [
        "[]",
        "null",
        '{"name": "A"}',
        '[{"name": "Zoë", "craft": "X"}, {"name": 1, "craft": "X"}, null, 3]',
    ]
    urls = [
        f"https://quotes.example/price?ids={key}&vs_currencies=usd"
        for key in ("bitcoin", "a.b", "moeda%20nova")
    ]

    def generate_body(feed: str) -> str | None:
        if _random.random() < 0.2:
            return _pick([None, *_INVALID_JSON_OBJECTS])
        if feed == "roster":
            return _generate_json_object(
                {
                    "number": _pick(["2", "2", "0", "2.5", '"2"']),
                    "people": _pick(people),
                }
            )
        quotes = _generate_rows(
            4,
            usd=prices,
            usd_24h_change=prices,
            usd_market_cap=prices,
            last_updated_at=epoch_seconds,
        )
        assets = ("bitcoin", "Bitcoin", "a.b", "moeda nova")
        return _generate_json_object(
            {**dict(zip(assets, map(_generate_json_object, quotes))), "error": '"late"'}
        )

    rows = _generate_rows(
        200,
        request_id=[0] * 20 + list(range(60)),
        feed=["quote"] * 4 + ["roster", "Quote"],
        asset=_ASSETS,
        url=urls,
        fetched_at=[datetime.fromisoformat(text) for text in _VALID_TIMESTAMPS],
        http_status=[200] * 8 + [299, 300, 199, None],
    )
    responses = [
        row | {"response_id": -index, "body": generate_body(row["feed"])}
        for index, row in enumerate(rows)
    ]
    url_encoded_case = {
        "url": urls[0].replace("bitcoin", "%C3%A9%2A~%2F%26"),
        "body": '{"é*~/&": {"usd": 1e-7}}',
    }
    return [
        *responses,
        responses[0] | url_encoded_case | {"response_id": 1, "http_status": 200},
    ]


def _generate_statuses() -> list[tuple]:
    events = []
    for order in range(45):
        event_time = datetime.fromisoformat(
            _pick(["2024-03-10 01:30:00", "2024-03-10 01:45:00", "2024-11-30 23:10:00"])
        )
        for stage in STAGES[: _pick([9, 9, 9, 8, 4])]:
            event_time += timedelta(
                seconds=_pick([300, 900] * 10 + [0, -60, 299.999999, 900.000001])
            )
            events.append(
                (f"order-{order}", stage, str(event_time), _pick(_BATCH_TIMESTAMPS))
            )
    statuses = [*STAGES, "Cancelled", "delivered", "É", "", None]
    noise_order_ids = ["order-0"] * 10 + [
        "order-1",
        "order-2",
        "unknown",
        "also unknown",
        "",
    ]
    noise_events = [
        (
            _pick(noise_order_ids),
            _pick(statuses),
            _pick(_TIMESTAMPS),
            _pick(_BATCH_TIMESTAMPS),
        )
        for _ in range(150)
    ]
    return _with_duplicates(
        [*events, *noise_events, ("never usable", None, None, _BATCH_TIMESTAMPS[0])]
    )


def _generate_customers() -> list[dict]:
    coordinates = [
        {"lat": math.nan, "lng": math.inf},
        {"lat": 999.0, "lng": None},
        {"lat": -10.5, "lng": -47.25},
        None,
    ]
    return _generate_versioned_rows(
        30,
        uid=["a", "A", "b", "c", "d", "e", "f", "", None],
        id=_IDS,
        password=["made-up-password"],
        social_insurance_number=["000-11-2222"],
        first_name=_TEXTS,
        phone_number=_PHONES,
        date_of_birth=_DATES,
        employment=[None, {"title": None}, {"title": "Cook", "key_skill": "Teamwork"}],
        address=[
            None,
            *_generate_rows(
                8, city=_TEXTS, street_address=_TEXTS, coordinates=coordinates
            ),
        ],
        credit_card=[
            None,
            *(
                {"cc_number": number}
                for number in (None, "0000-1111-2222-33 44x", "12-3", "١٢٣٤")
            ),
        ],
        user_id=_ID_ARRAYS,
        cpf=_CPFS,
    )


def _generate_orders() -> list[dict]:
    rows = _generate_rows(
        120,
        user_id=_CPFS,
        restaurant_cnpj=[*_CNPJS, "unknown"],
        menu_id=[1, 1, 1, 2, 3, 99, None],
        driver_license_number=_LICENCES,
        order_date=_TIMESTAMPS,
        total_amount=_AMOUNTS,
        payment_id=[None, "pay-0"] * 12 + [f"pay-{index}" for index in range(130)],
        **{BATCH_TIMESTAMP_COLUMN: _BATCH_TIMESTAMPS},
    )
    rows[1] |= {"payment_id": "pay-1", "order_date": "2024-06-30 23:30:00.5"}
    return _with_duplicates(
        [row | {"order_id": f"order-{index}"} for index, row in enumerate(rows)]
    )


def _generate_payments() -> list[dict]:
    rows = _generate_rows(
        120,
        payment_id=[1, 2**53 + 1],
        order_id=_IDS,
        amount=_AMOUNTS,
        currency=_TEXTS,
        payment_method=_TEXTS,
        payment_date=_TIMESTAMPS,
        status=["Completed"] * 4 + ["completed", "Failed", "Pending", None],
        **{BATCH_TIMESTAMP_COLUMN: _BATCH_TIMESTAMPS},
    )
    rows[1] |= {"payment_date": "2024-07-01 00:30:00.500000"}
    return _with_duplicates(
        [row | {"uuid": f"pay-{index}"} for index, row in enumerate(rows)]
    )


EDGE_CASE_TABLES = {
    "app_users": _generate_versioned_rows(
        40,
        user_id=_ID_ARRAYS,
        uuid=["a", "A", "b", "c", "", None],
        first_name=_NAMES,
        last_name=_NAMES,
        date_birth=_DATES,
        city=_TEXTS,
        phone_number=_PHONES,
        last_access_time=[
            "2024-03-10T02:30:00",
            "2024-03-10T02:30:00.5",
            "2024-03-10 02:30:00",
            None,
        ],
        cpf=_CPFS,
    ),
    "customer_profiles": _generate_customers(),
    "drivers": _generate_versioned_rows(
        60,
        driver_id=_IDS,
        uuid=_UUIDS,
        first_name=_TEXTS,
        date_birth=_DATES,
        phone_number=_PHONES,
        license_number=_LICENCES,
        vehicle_type=["Car", "car", "Walk", None],
        vehicle_year=["2020"] * 8 + ["0007", "+2020", " 2020", "2147483648", "", None],
        cpf=_CPFS,
    ),
    "restaurants": _generate_versioned_rows(
        60,
        restaurant_id=_IDS,
        uuid=_UUIDS,
        name=_TEXTS,
        address=["Rua A, 1\nVila B", "x" * 40_000, None],
        city=["Recife", "Recife", "Recife", "recife", "", None],
        cuisine_type=["French", "", None],
        opening_time=_TIMES_OF_DAY,
        closing_time=_TIMES_OF_DAY,
        average_rating=[
            4.5,
            4.5,
            4.125,
            1.005,
            9.994,
            9.995,
            -9.99,
            math.nan,
            math.inf,
            None,
        ],
        num_reviews=[0, 0, -1, 2**31 - 1, 2**31, None],
        cnpj=_CNPJS,
    ),
    "menu_items": _generate_versioned_rows(
        80,
        menu_id=[1] * 8 + list(range(2, 14)),
        restaurant_id=_IDS,
        item_name=_TEXTS,
        price=_AMOUNTS[:3] * 3 + _AMOUNTS,
        category=["Dessert", None],
        availability=[True, True, False, None],
    ),
    "food_orders": _generate_orders(),
    "order_status": _generate_statuses(),
    "payments": _generate_payments(),
    "collection_docs": _generate_documents(),
    "landing_files": _generate_uploads(),
    "feed_responses": _generate_responses(),
    "asset_watchlist": list(enumerate(_ASSETS * 2)),
    "events": _with_duplicates(
        _generate_rows(
            150,
            event_id=[1, 2],
            ts=[
                None,
                datetime(2024, 3, 10, 2, 30),
                datetime(2024, 3, 10, 23, 59),
                datetime(2024, 3, 11),
            ],
            user_id=[1, 2, 3, None],
            event_type=["click", "Click", None],
            value=_AMOUNTS,
            props=["{}", None],
        )
    ),
}
