"""Small edge-case test tables. All values are synthetic."""

import csv
import io
import random
from datetime import timedelta

from tests.support.rows import utc_time, write_tables
from tillwatch.schema import PAYMENT_FEED, PAYMENTS

MICROSECOND = timedelta(microseconds=1)

# Includes month ends and the cutoff so that windows span those boundaries.
ANCHOR_TIMES = [
    "2024-06-10 12:00:00",
    "2024-06-30 23:00:00",
    "2024-08-31 23:00:00",
    "2024-09-07 05:00:00",
]
OFFSETS = [
    timedelta(hours=hours) + micros * MICROSECOND
    for hours in (0, 1, 6, 24, 168)
    for micros in (-1, 0, 0, 1)
]
INVALID_TIMESTAMPS = [
    "n/a",
    "",
    "2024-06-31 10:00:00",
    "2024-06-01T10:00:00",
    "2024-06-01 24:00:00",
    "2024-06-01 10:00:60",
    "2024-06-01 10:00:00.1234567",
    "2024-06-01 10:00:00\n",
    " 2024-06-01 10:00:00",
    "2024-6-1 10:00:00",
    "2024-06-01",
    "0000-01-01 00:00:00",
]
PRICES = [
    None,
    0.0,
    -0.0,
    -0.5,
    -1.0,
    -249.95,
    49.99,
    50.0,
    100.0,
    123.45678,
    5000.0,
    5000.01,
    155778.26,
]
EMAILS = [None, "", "A@x.example", "a@x.example", "a@x.example ", "card:1_1"]
EMAILS += [f"{i}@y.example" for i in range(60)]
CITIES = [
    None,
    "",
    "null",
    "Izmir",
    "izmir",
    "Ören",
    "Ören",
    "Ａ",
    "\U0001f600",
    "x" * 2000,
]
SCORES = [None, 0.0, 0.01, 0.01, 0.25, 0.3, 0.5, 0.7, 0.9785, 0.98, 0.99, 1.0]
VERDICTS = ["fraud", " Fraud ", "legit", "LEGIT ", "unsure", "fraud\t", None]

# Malformed values to inject into raw CSV lines, as (field index, replacement text).
MALFORMED_FIELDS = [
    (0, ""),
    (0, "9223372036854775808"),
    (0, "+7"),
    (1, "2024-02-30 10:00:00"),
    (1, '""'),
    (2, "2"),
    (2, "yes"),
    (2, "01"),
    (3, "1e3"),
    (3, "12."),
    (3, '"1.249,50"'),
    (4, " 1"),
    (14, "0042"),
    (14, "٤٢"),
    (19, '"open'),
    (19, 'mis"placed'),
    (19, '"closed"early'),
    (19, '"a ""b"", c\\"'),
    (19, "one,too many"),
]


def write_edge_case_tables(data_dir):
    """Write skewed edge-case tables: copies of one payment, with distinct IDs, are a third of the payments and feed."""
    rng = random.Random(7)
    payment_times = {
        payment_id: utc_time(rng.choice(ANCHOR_TIMES)) + rng.choice(OFFSETS)
        for payment_id in range(400)
    }
    payments = [
        _make_payment(rng, payment_id, paid_at)
        for payment_id, paid_at in payment_times.items()
    ]
    for payment_id in range(400, 600):
        payment_times[payment_id] = payment_times[0]
        payments.append(
            {**payments[0], "payment_id": payment_id, "price": rng.choice(PRICES)}
        )
    for payment_id, invalid_timestamp in enumerate(INVALID_TIMESTAMPS, start=600):
        payment_times[payment_id] = payment_times[1]
        payments.append(
            {
                **_make_payment(rng, payment_id, payment_times[1]),
                "payment_date": invalid_timestamp,
            }
        )
    rng.shuffle(payments)
    payment_times[999] = payment_times[2]

    return write_tables(
        data_dir,
        payments=payments,
        merchants=[
            {"merchant_id": n, "merchant_segment": rng.choice(["KEY", None])}
            for n in (1, 2, 3, 9)
        ],
        payment_lines=_make_raw_lines(rng, payments),
        payment_feed=_make_feed(rng, payments, payment_times),
        score_log=_make_scores(rng, payment_times),
        shadow_log=_make_shadow_calls(rng, payment_times),
        analyst_reviews=_make_reviews(rng, payment_times),
    )


def _make_payment(rng, payment_id, paid_at):
    defaults = {
        field.name: rng.choice(["B", "a", "10", "9", None]) for field in PAYMENTS
    }
    return defaults | {
        "payment_id": payment_id,
        "payment_date": paid_at.strftime("%Y-%m-%d %H:%M:%S.%f").removesuffix(
            ".000000"
        ),
        "is_fraud_transaction": int(rng.random() < 0.2),
        "price": rng.choice([*PRICES, round(rng.uniform(1, 900), 2)]),
        "installment": rng.choice([None, 1, 1, 2]),
        "is_threeds": rng.choice([None, 0, 1, 2]),
        "blockage_day_count": rng.randrange(30),
        "settlement_period": 1,
        "payment_source_id": None,
        "bin_number": rng.choice([None, 7, 123, 411111, 411122, 550000]),
        "last_four_digits": rng.choice([None, 42, rng.randrange(200)]),
        "card_type": rng.choice([None, "", "DEBIT"]),
        "card_family": (
            None if paid_at >= utc_time("2024-09-01") else "only before the cutoff"
        ),
        "buyer_email": rng.choice(EMAILS),
        "buyer_city": rng.choice(
            [*CITIES, f"town {rng.randrange(500)}", f"town {payment_id}"]
        ),
        "buyer_country": rng.choice([None, "Turkey", "Turkey", "TURKEY"]),
        "merchant_id": rng.choice([None, 1, 2, 3, 4]),
        "merchant_register_date": rng.choice(
            [None, "n/a", "0001-01-01 00:00:00", *ANCHOR_TIMES]
        ),
        "merchant_city": rng.choice(CITIES),
        "merchant_segment": None,
    }


def _make_raw_lines(rng, payments):
    raw_lines = [None, "", "too,short"]
    for i in range(120):
        payment = {**rng.choice(payments), "payment_id": rng.randrange(580, 640)}
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(
            payment[name] for name in PAYMENTS.names
        )
        fields = buffer.getvalue().split(",")
        if i < len(MALFORMED_FIELDS):
            field_index, malformed_value = MALFORMED_FIELDS[i]
            fields[field_index] = malformed_value
        raw_lines.append(",".join(fields))
    headers = [
        (file_name, 1, ",".join(PAYMENTS.names))
        for file_name in ("a.csv", "A.csv", "header_only.csv")
    ]
    lines = headers + [
        (rng.choice(["a.csv", "A.csv"]), n + 2, text)
        for n, text in enumerate(raw_lines)
    ]
    return [
        (
            line_id,
            file_name,
            line_no,
            utc_time("2024-10-01", days=rng.randrange(2)),
            text,
        )
        for line_id, (file_name, line_no, text) in enumerate(lines)
    ]


def _make_feed(rng, payments, payment_times):
    hour = timedelta(hours=1)
    delays = [
        -MICROSECOND,
        timedelta(0),
        hour / 2,
        hour,
        hour + MICROSECOND,
        500 * hour,
    ]
    messages = {}
    for payment in payments * 2:
        paid_at = (
            payment_times[payment["payment_id"]] + rng.choice([0] * 9 + [300]) * hour
        )
        received_at = paid_at + rng.choice(delays)
        overrides = {
            "payment_date": rng.choice([paid_at] * 20 + [None]),
            "price": rng.choice(PRICES),
        }
        message = {name: payment.get(name) for name in PAYMENT_FEED.names} | overrides
        messages[payment["payment_id"], received_at] = message | {
            "received_at": received_at
        }
    return [*messages.values(), *rng.sample(list(messages.values()), 50)]


def _make_scores(rng, payment_times):
    rows = []
    for payment_id, paid_at in list(payment_times.items())[10:]:
        score = rng.choice([*SCORES, rng.random(), rng.random()])
        label = int(rng.random() < 0.9 * (score or 0.1))
        rows.append((payment_id, paid_at, label, score, rng.choice([None, 0, 1])))
    return rows


def _make_shadow_calls(rng, payment_times):
    calls = [
        (
            payment_id,
            payment_times[payment_id] + rng.choice(OFFSETS),
            rng.choice(SCORES),
            rng.choice([None, 5.0, 100.0]),
        )
        for payment_id in rng.choices(list(payment_times), k=700)
    ]
    return calls + calls[:40]


def _make_reviews(rng, payment_times):
    delays = [
        -timedelta(days=3),
        *OFFSETS,
        timedelta(hours=336),
        timedelta(hours=336) + MICROSECOND,
    ]
    reviewed_ids = rng.choices(list(payment_times), k=400) + [20] * 200 + [999, 999]
    reviews = [
        (
            review_id,
            payment_id,
            payment_times[payment_id] + rng.choice(delays),
            rng.choice(VERDICTS),
            "line one\nline two",
        )
        for review_id, payment_id in enumerate(reviewed_ids)
    ]
    return reviews + reviews[:30]
