"""Small random tables that cover edge cases: ties, nulls, duplicates, orphaned rows and malformed JSON."""

import json
from datetime import date, datetime, timedelta
from itertools import product
from random import Random

from tests.building import (
    config,
    make_priced_offer,
    make_response,
    route,
    make_snapshot,
    threshold,
    watchlist,
)
from tests.offer_cases import REJECTED_CASES, VALID_CASES

AIRPORTS = ["QZV", "XKW", "AAA", "BBB", "aaa", "ÅÄÖ"]
DATES = [
    date(2025, 5, 17) + timedelta(days=days)
    for days in (-50, -3, 0, 0, 1, 3, 4, 30, 31)
]
PRICES = [
    None,
    -5,
    0,
    0.01,
    30,
    99.99,
    100,
    100,
    100,
    100.01,
    150,
    150,
    200,
    300,
    300.01,
    9_999_999_999.99,
]
# Some collection timestamps share a minute, and one falls in the UK daylight saving time gap.
COLLECTIONS = [
    *(
        datetime(2025, 3, day, 6, 0, second)
        for day in (12, 19, 20, 21, 27)
        for second in (5, 40)
    ),
    datetime(2025, 3, 28),
    datetime(2025, 3, 30, 1, 30, 15, 250),
    datetime(2025, 4, 3, 23, 59, 59, 999_998),
    *[datetime(2025, 4, 3, 23, 59, 59, 999_999)] * 6,
]
EDGE_CASE_OFFERS = [offer for offer, _ in VALID_CASES + REJECTED_CASES]
INVALID_JSON = [
    "",
    " ",
    "<html>",
    '{"data": [',
    '{"data": [1]} x',
    '{"data": [1]}]}',
    "[1],[2]",
    "[1]]",
]


def make_edge_case_tables(seed):
    rng = Random(seed)
    choice = rng.choice
    pairs = list(product(AIRPORTS, repeat=2))
    tracked_pairs = [
        ("QZV", "XKW"),
        *rng.sample([pair for pair in pairs if pair != ("QZV", "XKW")], 23),
    ]

    def random_settings():
        return {
            "adults": choice([1] * 8 + [0, 3]),
            "cabin": choice(["ECONOMY"] * 9 + ["economy"]),
            "currency": choice(["GBP"] * 9 + ["EUR"]),
        }

    def random_request():
        origin, destination = choice(pairs[:14])
        return {
            "origin": origin,
            "destination": destination,
            "departure_date": choice(DATES[1:5]),
            **random_settings(),
        }

    def random_offers():
        return [
            choice([choice(EDGE_CASE_OFFERS), make_priced_offer(choice(PRICES[1:]))])
            for _ in range(rng.randrange(5))
        ]

    def random_snapshot(snapshot_id):
        departure_time = datetime(2025, 5, 17) + timedelta(
            hours=choice([0, 4, 26, 26, 27])
        )
        return make_snapshot(
            snapshot_id,
            choice(
                [1, 1, rng.randint(1, 12), rng.randint(1, 160), rng.randint(1, 160)]
            ),
            choice(PRICES),
            choice(COLLECTIONS),
            carrier_code=choice(["Q1", "Q1", "Q2", "q1", "CHARTER-Q1", None]),
            validating_airline_code=choice(["Q1", None]),
            departure_time=choice([departure_time] * 9 + [None]),
            arrival_time=choice(
                [departure_time + timedelta(hours=choice([2, 2, -1]))] * 9 + [None]
            ),
            stops=choice([0, 0, 1, 2, -1, None]),
            duration_minutes=choice([0, 60, 90, 120, 150, None]),
            currency=choice(["GBP", "GBP", "USDX", None]),
        )

    def random_response(run_id, plan_pos):
        started_at = COLLECTIONS[run_id % 13] + timedelta(days=choice([0] * 9 + [1]))
        body = choice(
            [json.dumps({"data": random_offers()})] * 8
            + [choice([*INVALID_JSON, None, "[]", '{"data": {}}'])]
        )
        return make_response(
            run_id,
            plan_pos,
            **random_request(),
            non_stop=choice([False, False, True]),
            collected_at=started_at,
            fetched_at=started_at + timedelta(seconds=rng.randrange(1500)),
            body=body,
            error=choice([None] * 25 + ["", "timed out"]),
        )

    def random_run(run_id):
        started_at = choice(COLLECTIONS[2:] + [datetime(2025, 1, 1)])
        return {
            "run_id": run_id,
            "started_at": started_at,
            "finished_at": choice(
                [
                    None,
                    *(
                        started_at + timedelta(seconds=s)
                        for s in (-1, 0, 0.25, 7, 9, 86_400)
                    ),
                ]
            ),
            "status": choice(
                [
                    "success",
                    "success",
                    "no_data",
                    "error",
                    "ERROR",
                    "a status that is far too long",
                ]
            ),
            "rows_inserted": choice([None, 0, 3, 50]),
        }

    def random_archive_file(index):
        request = random_request()
        timestamp = (
            choice(["20250330_0130"] * 9 + ["20250230_0130", "20250330_2400"])
            + f"{index % 60:02d}"
        )
        stem = f"{request['origin']}_{request['destination']}_{request['departure_date']}_{timestamp}"
        name = choice(
            [f"{stem}.json"] * 7
            + [f"{stem}.JSON", f"{stem} (copy).json", f"A_{stem}.json"]
        )
        content = choice(
            [json.dumps(random_offers(), indent=2)] * 5
            + [choice([*INVALID_JSON, '{"data": []}', "null"])]
        )
        return {"file_name": name, "content": content}

    def random_watchlist(watchlist_id):
        routes = [
            choice([*pairs[:14], None, (None, "AAA"), ("AAA ", "BBB")])
            for _ in range(rng.randrange(5))
        ]
        dates = [
            choice(
                [*map(str, DATES[1:5]), None, "2025-5-17", "2025-02-30", "2025-05-17\n"]
            )
            for _ in range(4)
        ]
        all_settings = {
            **random_settings(),
            "non_stop": choice([False, True]),
            "max_offers": choice([-1, 0, 1, 2, 2**31 - 1]),
        }
        sampled_settings = {
            name: value for name, value in all_settings.items() if rng.random() < 0.7
        }
        return watchlist(
            watchlist_id,
            choice([routes] * 9 + [None]),
            choice([dates] * 8 + [[], None]),
            **sampled_settings,
        )

    def random_feed_row(feed_pos):
        offer_json = choice(
            [json.dumps(choice([*random_offers(), None]))] * 6
            + [choice([*INVALID_JSON, None])]
        )
        row = {
            "feed_pos": feed_pos,
            **random_request(),
            "stops": choice([0, 1, None]),
            "offer": offer_json,
        }
        return {**row, choice(["cabin"] + ["unused"] * 15): None}

    responses = [
        random_response(run_id, 2 * index)
        for run_id in range(45, 85)
        for index in range(5)
    ]
    responses += [make_response(99, 0, EDGE_CASE_OFFERS), *rng.sample(responses, 30)]
    route_keys = {
        *(f"{origin}-{destination}" for origin, destination in pairs[:28]),
        " qzv-xkw ",
        "åäö-QZV",
        "QZV–XKW",
    }
    return {
        "routes": [
            route(n, *pair, is_active=n % 5 > 0)
            for n, pair in enumerate(tracked_pairs, start=1)
        ],
        "search_configs": [
            config(1, 1, departure_date=date(2025, 5, 17)),
            *(
                config(
                    n,
                    rng.randint(1, 27),
                    departure_date=choice(DATES),
                    **random_settings(),
                )
                for n in range(2, 151)
            ),
        ],
        "fare_snapshots": [
            random_snapshot(n) for n in rng.sample(range(-50, 9000), 2500)
        ],
        "ingest_runs": [random_run(run_id) for run_id in range(50)],
        "alert_thresholds": [
            threshold(key, choice([None, 0, 100, 100, 150.01]))
            for key in sorted(route_keys)
        ],
        "search_responses": responses,
        "raw_archive": [random_archive_file(index) for index in range(60)],
        "watchlists": [random_watchlist(n) for n in range(60)],
        "offer_feed": [
            random_feed_row(n) for n in rng.sample(range(-70_000, 200_000), 400)
        ],
    }
