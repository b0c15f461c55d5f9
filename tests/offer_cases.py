"""Synthetic edge-case and malformed offers, with their expected parsing results."""

from datetime import datetime

from tests.building import (
    BASE_OFFER,
    DURATION_PATH,
    FIRST_SEGMENT_PATH,
    LAST_SEGMENT_PATH,
    MISSING,
    TOTAL_PATH,
    money,
    offer,
    make_segment,
)

SEGMENTS_PATH = ("itineraries", 0, "segments")
DEPARTURE_TIME_PATH = (*FIRST_SEGMENT_PATH, "departure", "at")
ARRIVAL_TIME_PATH = (*LAST_SEGMENT_PATH, "arrival", "at")
CARRIER_PATH = (*FIRST_SEGMENT_PATH, "carrierCode")
CURRENCY_PATH = ("price", "currency")
VALIDATING_AIRLINES_PATH = ("validatingAirlineCodes",)

OUTBOUND_ITINERARY = BASE_OFFER["itineraries"][0]
FIRST_SEGMENT, LAST_SEGMENT = OUTBOUND_ITINERARY["segments"]
RETURN_ITINERARY = {
    "segments": [
        make_segment("Q2", "CCC", "2026-06-09T08:00", "DDD", "2026-06-09T09:00:30Z"),
        make_segment("Q2", "DDD", "2026-06-09T10:00+05:00", "EEE", "2026-06-09T12:00"),
        make_segment(7, "EEE", "2026-06-09T12:00", 5, "2026-06-09T14:00"),
        make_segment("Q1", 5, "2026-06-09T15:00", "FFF", "2026-06-09T18:00"),
        make_segment("Q1", "FFF", "2026-06-09T17:59", "AAA", "2026-06-09T20:00"),
    ]
}

BASE_FARE = {
    "origin_iata": "AAA",
    "destination_iata": "CCC",
    "departure_time": datetime(2026, 6, 1, 8),
    "arrival_time": datetime(2026, 6, 1, 13, 35),
    "carrier_code": "Q1",
    "validating_airline_code": "Q3",
    "stops": 1,
    "duration_minutes": 635,
    "price_total": money("412.30"),
    "currency": "GBP",
}

# Pairs of (offer, expected fare fields that differ from BASE_FARE).
VALID_CASES = [
    (offer(), {}),
    (
        offer(
            {
                ("itineraries",): [
                    OUTBOUND_ITINERARY,
                    RETURN_ITINERARY,
                    None,
                    {"segments": 3},
                ]
            }
        ),
        {},
    ),
    (offer({("extra",): {"a.b": [[1.5, True], {"": None}], "é ": 10**30}}), {}),
    (
        offer({SEGMENTS_PATH: [FIRST_SEGMENT]}),
        {
            "destination_iata": "BBB",
            "arrival_time": datetime(2026, 6, 1, 9, 20),
            "stops": 0,
        },
    ),
    (offer({SEGMENTS_PATH: [FIRST_SEGMENT, {}, 7, LAST_SEGMENT]}), {"stops": 3}),
    *(
        (offer({VALIDATING_AIRLINES_PATH: value}), {"validating_airline_code": None})
        for value in (MISSING, None, [], [None], "Q3")
    ),
    (offer({CARRIER_PATH: None}), {"carrier_code": None}),
    (offer({CARRIER_PATH: "ÅÄÖ😀5678"}), {"carrier_code": "ÅÄÖ😀5678"}),
    (offer({CARRIER_PATH: "null"}), {"carrier_code": "null"}),
    (offer({CURRENCY_PATH: None}), {"currency": None}),
    (
        offer({(*FIRST_SEGMENT_PATH, "departure", "iataCode"): None}),
        {"origin_iata": None},
    ),
    (
        offer({(*FIRST_SEGMENT_PATH, "departure", "iataCode"): 12}),
        {"origin_iata": "12"},
    ),
    (
        offer({(*LAST_SEGMENT_PATH, "arrival", "iataCode"): ["CCC", True]}),
        {"destination_iata": '["CCC",true]'},
    ),
    (
        offer(
            {
                (*FIRST_SEGMENT_PATH, "arrival"): MISSING,
                (*LAST_SEGMENT_PATH, "carrierCode"): MISSING,
            }
        ),
        {},
    ),
    (offer({DEPARTURE_TIME_PATH: None}), {"departure_time": None}),
    *(
        (offer({DEPARTURE_TIME_PATH: timestamp}), {})
        for timestamp in (
            "2026-06-01T08:00",
            "2026-06-01T08:00Z",
            "2026-06-01T08:00-11:30",
        )
    ),
    (
        offer({DEPARTURE_TIME_PATH: "2026-03-29T01:30:00.25"}),
        {"departure_time": datetime(2026, 3, 29, 1, 30, 0, 250_000)},
    ),
    *(
        (offer({TOTAL_PATH: total}), {"price_total": money(price)})
        for total, price in [
            (412.3, "412.30"),
            (7, "7.00"),
            (1e-7, "0.00"),
            ("412.305", "412.31"),
            ("-0.005", "-0.01"),
            ("0009", "9.00"),
            ("9999999999.994", "9999999999.99"),
        ]
    ),
    *(
        (offer({DURATION_PATH: duration}), {"duration_minutes": minutes})
        for duration, minutes in [
            ("PT2H", 120),
            ("PT45M", 45),
            ("P1DT2H30M", 150),
            ("PT1.5H", 300),
            ("P1MT5M", 1),
            ("PTH2H", 120),
            ("PT2147483647M", 2**31 - 1),
            *((duration, 0) for duration in (MISSING, None, "", "PT30S", "pt2h")),
        ]
    ),
]

BAD_PRICES = (
    None,
    "",
    "abc",
    "1,000",
    "1_000",
    "NaN",
    "1e3",
    " 5",
    "5\n",
    "+5",
    "5.",
    ".5",
    "٥",
    True,
    [5],
    1e10,
)
BAD_TIMES = (
    "x",
    "",
    "2026-06-01",
    "2026-06-01 08:00",
    "2026-02-30T08:00",
    "2026-06-01T24:00",
    "2026-06-01T08:00:60",
    "2026-06-01T08:00+0100",
    "2026-06-01T08:00\n",
    "0000-06-01T08:00",
    20260601,
)

# Pairs of (offer, expected rejection reason).
REJECTED_CASES = [
    *((value, "structure") for value in (None, 7, "withdrawn", [], [BASE_OFFER], {})),
    *(
        (offer({("itineraries",): value}), "structure")
        for value in (MISSING, None, [], [None], OUTBOUND_ITINERARY)
    ),
    *(
        (offer({SEGMENTS_PATH: value}), "structure")
        for value in (MISSING, None, [], "x", [FIRST_SEGMENT, None])
    ),
    *(
        (offer({path: MISSING}), "structure")
        for path in (
            CARRIER_PATH,
            DEPARTURE_TIME_PATH,
            ARRIVAL_TIME_PATH,
            TOTAL_PATH,
            CURRENCY_PATH,
        )
    ),
    (offer({("price",): None}), "structure"),
    (offer({CURRENCY_PATH: MISSING, TOTAL_PATH: "abc"}), "structure"),
    *(
        (offer({TOTAL_PATH: total}), "price")
        for total in (*BAD_PRICES, "9999999999.995", "-10000000000")
    ),
    (offer({TOTAL_PATH: "abc", DURATION_PATH: "PTH"}), "price"),
    *(
        (offer({DURATION_PATH: duration}), "duration")
        for duration in (
            90,
            ["PT2H"],
            False,
            "PTH",
            "PT2HM",
            "PT2147483648M",
            "PT35791395H",
            f"PT{10**40}H",
        )
    ),
    (offer({DURATION_PATH: "PTH", DEPARTURE_TIME_PATH: "x"}), "duration"),
    *((offer({DEPARTURE_TIME_PATH: timestamp}), "time") for timestamp in BAD_TIMES),
    (offer({ARRIVAL_TIME_PATH: "x", CARRIER_PATH: 7}), "time"),
    *((offer({CARRIER_PATH: code}), "code") for code in ("123456789", 7, False, {})),
    *((offer({VALIDATING_AIRLINES_PATH: [code]}), "code") for code in ("123456789", 7)),
    *((offer({CURRENCY_PATH: code}), "code") for code in ("GBP ", 826)),
]
