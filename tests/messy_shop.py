"""Generate a small, dirty shop dataset, skewed so that one key holds a third of each table.

All names, emails and payloads, including the malformed ones, are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta

TAGS = [
    "apple",
    "Apple",
    " apple",
    "beef",
    "corn",
    "dill",
    "éclair",
    "",
    "𝔣ig",
    "ｆig",
    "kale",
    "lime",
]
RECIPE_IDS = [f"r{number:016x}" for number in range(60)]

_NAMED_PLACES = [
    ("CHICAGO", "IL", (41.9, -87.6)),
    ("CHICAGO", "IL", (41.8, -87.7)),
    ("CHICAGO", "IL", None),
    ("Chicago", "IL", (10.0, 10.0)),
    ("GARY", "IN", (41.6, -87.3)),
    ("GARY", "IN", (None, -99.0)),
    ("CONCORD", "KY", (38.7, -83.5)),
    ("CONCORD", "KY", (38.7, -83.5)),
    ("ASHLAND", "KY", (38.7, -83.5)),
    ("OAKLAND", "CA", (37.8, -122.3)),
    (" Oakland ", "CA", (37.9, -122.1)),
    ("PLEASANT HILL", "CA", None),
    ("PLEASANT HILL", "CA", (None, None)),
    ("ARLINGTON", "TX", (32.7, -97.1)),
    ("EASTEND", "AK", (52.0, 179.95)),
    ("WESTEND", "AK", (52.0, -179.95)),
    ("POLE", "AK", (90.0, 0.0)),
    ("NEAR POLE", "AK", (89.9, 135.0)),
    ("ANTIPODE", "XX", (-41.9, 92.4)),
    ("ORIGIN", "XX", (0.0, 0.0)),
    ("ÑANDÚ", "XX", (0.0, 0.2)),
    ("", "XX", (1.0, 1.0)),
    ("STATELESS", "", (2.0, 2.0)),
    (None, "XX", (3.0, 3.0)),
    ("NOSTATE", None, (4.0, 4.0)),
]


class _MessyDataGenerator(random.Random):
    def maybe(self, value, null_rate=0.05):
        return None if self.random() < null_rate else value

    def skewed(self, values):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def retyped(self, text):
        if text is None:
            return None
        formatters = [
            str.title,
            str.title,
            str.lower,
            str.upper,
            " {} ".format,
            str.title,
        ]
        corruptions = [
            "{}\t".format,
            " {}".format,
            lambda t: t[1:],
            lambda t: t[:1] + "é" + t[2:-1],
        ]
        return self.choice(corruptions if self.random() < 0.15 else formatters)(text)

    def with_copies(self, rows, heavy=0):
        rows = rows + self.sample(rows, len(rows) // 10) + [rows[0]] * heavy
        self.shuffle(rows)
        return rows


def generate_messy_tables(seed):
    rng = _MessyDataGenerator(seed)
    cities = _NAMED_PLACES + [
        (
            f"TOWN {n % 40}",
            "KY",
            (round(rng.uniform(37, 40), 1), round(rng.uniform(-85, -82), 1)),
        )
        for n in range(50)
    ]
    places = [("ARLINGTON", "TX"), ("BROWNSVILLE", "TX")] + [row[:2] for row in cities]

    def generate_place():
        city, state = rng.skewed(places)
        return rng.retyped(city), state and rng.choice(
            [state, state, state.lower(), f" {state}"]
        )

    customer_ids = [2**33 + 7 * n for n in range(120)]
    names = ["Ana", " ana", "Bo", "Émile", "émile ", "Zoe", "", None, "李"]
    emails = [f"user{n}@example.com" for n in range(150)] + [
        " USER1@example.com",
        " ",
        None,
    ] * 10
    tags = list(enumerate([*TAGS, "beef", None], start=100))
    return {
        "us_cities": cities,
        "supplier_info": [
            (n, rng.maybe(f"Farm {n % 9}"), *generate_place())
            for n in rng.sample(range(999), 45)
        ],
        "customer_data": [
            (n, rng.choice(names), rng.choice(names), rng.choice(emails))
            for n in customer_ids[:110]
        ],
        "customer_address": [
            (n, rng.maybe(rng.skewed(customer_ids)), *generate_place())
            for n in rng.sample(range(9999), 330)
        ],
        "recipe_tags": tags,
        "customer_survey": rng.with_copies(
            [
                (
                    rng.maybe(rng.skewed(customer_ids)),
                    rng.maybe(rng.skewed(range(100, 116))),
                    rng.maybe(rng.random() < 0.8),
                )
                for _ in range(700)
            ]
        ),
        "recipe": [_generate_recipe(rng, recipe_id) for recipe_id in RECIPE_IDS[:50]],
        "website_activity": _generate_activity(rng, customer_ids),
        **_generate_order_tables(rng),
    }


def _generate_recipe(rng, recipe_id):
    tags = rng.choices(
        [*TAGS[:-1], "unlisted", None], k=rng.choice([0, 1, 3, 6, 12, 20])
    )
    if rng.random() < 0.2:
        tags = ["beef", "corn", "dill"]
    name = " ".join(filter(None, tags[:2])) + " pie"
    return recipe_id, rng.maybe(name), rng.maybe(tags)


def _generate_payload(rng):
    recipe_id = rng.skewed([*RECIPE_IDS[:12], *RECIPE_IDS[48:52], 7, None])
    query = rng.choice(
        ["Jalapeño", " jalapeño ", "view recipe", 'the "best"', "", None, "kale"]
    )
    fields = rng.choice(
        [{"event": "view_recipe", "recipe_id": recipe_id}] * 6
        + [{"event": "search", "query": query, "filters": ["quick"]}] * 4
        + [{"event": "save_recipe", "recipe_id": recipe_id}] * 2
        + [
            {"event": "VIEW_RECIPE", "Recipe_Id": recipe_id},
            {"event": "view-recipe", "recipe_id": recipe_id},
            {"event": "Search", "q": query},
            {"event": "pageview", "page": "home", "banner": {"recipe_id": recipe_id}},
            {"event": rng.choice([7, None, True]), "build": rng.choice([41, "4.2"])},
            {},
        ]
    )
    text = json.dumps({**fields, "device": rng.choice(["phone", "desktop"])})
    escaped = text.replace("view_", "\\u0076iew_").replace("search", "\\u0073earch")
    invalid = [
        None,
        "",
        " ",
        "null",
        "view\nrecipe",
        text[:-1],
        text[:30],
        f"[{text}]",
        text + text,
    ]
    return rng.choice([*invalid, escaped, escaped]) if rng.random() < 0.12 else text


def _generate_activity(rng, customer_ids):
    gap_seconds = [
        0,
        0,
        1e-6,
        0.4,
        0.9,
        3,
        20,
        60,
        600,
        600.000001,
        1800,
        1800.000001,
        90_000,
    ]
    # The bot session starts with a burst of events at a local time inside the DST gap.
    burst_gaps = [0, 0.5, 1, 2] * 25
    sessions = [
        (
            "robot",
            datetime(2024, 3, 10, 2, 29),
            burst_gaps + rng.choices(gap_seconds, k=300),
        )
    ]
    for name in [None, "", "Robot", *map(str, range(110))]:
        start = datetime(2024, 2, 20) + timedelta(
            days=rng.choice([0, 1, 5, 18, 19, 20, 26, 33])
        )
        start += timedelta(seconds=rng.choice([0, 7000, 86_390]))
        sessions.append((name, start, rng.choices(gap_seconds, k=rng.randint(1, 12))))

    rows = [
        (2**53, "robot", datetime(2024, 3, 10, 2, 30), '{"event":"view_recipe"}', None)
    ]
    for session_id, event_time, gaps in sessions:
        customer_id = rng.skewed(customer_ids)
        for gap in gaps:
            event_time += timedelta(seconds=gap)
            event_id = 2**53 + rng.randrange(4000)
            for delay in [0] * rng.choice([1] * 9 + [2]) + [5] * (rng.random() < 0.05):
                timestamp = rng.maybe(event_time + timedelta(seconds=delay), 0.03)
                rows.append(
                    (
                        event_id,
                        session_id,
                        timestamp,
                        _generate_payload(rng),
                        rng.maybe(customer_id, 0.3),
                    )
                )
            if rng.random() < 0.05:
                rows.append((*rows[-1][:4], rng.choice(customer_ids)))
    rows.append((1, "timeless", None, '{"event":"view_recipe","recipe_id":"r1"}', None))
    return rng.with_copies(rows, heavy=400)


def _generate_order_tables(rng):
    segments = ["AUTOMOBILE", "automobile", "AUTOMOBILE ", "Building", None]
    priorities = ["1-URGENT", "1-urgent", " 1-URGENT", "2-HIGH", None]
    prices = [10.0, 10.004, 1.005, 2.675, 0.0, -3.125, 99.99, 250.5, 1e15]
    invalid_prices = [None, float("nan"), float("inf"), float("-inf")]

    def generate_line_item():
        price = rng.choice(prices) if rng.random() < 0.5 else rng.randrange(10**5) / 100
        price = rng.choice(invalid_prices) if rng.random() < 0.04 else price
        order_key = rng.skewed(range(420))
        part_key = rng.maybe(rng.randrange(30))
        return order_key, part_key, rng.maybe(rng.randrange(9)), price

    def generate_order(key):
        date = datetime(
            rng.choice([1995, 1996]), 1, rng.randint(1, 5), rng.choice([0, 23])
        )
        return (
            key,
            rng.maybe(rng.skewed(range(65))),
            rng.maybe(date),
            rng.skewed(priorities),
        )

    return {
        "customer": [(0, "AUTOMOBILE")]
        + [(key, rng.skewed(segments)) for key in range(1, 60)],
        "orders": [
            (0, 0, datetime(1995, 1, 1), "1-URGENT"),
            *map(generate_order, range(1, 400)),
        ],
        "lineitem": rng.with_copies(
            [(0, 1, 1, 5.0)] + [generate_line_item() for _ in range(900)], heavy=300
        ),
    }
