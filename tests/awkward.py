"""A small synthetic shop dataset with realistic data quality problems and skewed keys."""

import random
from datetime import date, timedelta

from tests.support import ShopBuilder

_LOAD_TIMES = (
    "2024-03-31 23:00",
    "2024-06-30 08:00",
    "2024-06-30 23:00",
    "2024-09-30 23:00",
    "2024-12-31 23:00",
)
_DIRTY_VALUES = (
    None,
    "",
    " ",
    "NULL",
    "n/a",
    "1,5",
    "-3",
    "7.5",
    "2024-02-30",
    "\u00a02\t",
    "1e1",
)


def make_dirty_shop(seed=7):
    """Build feeds with row ids out of load order, a hot key on a third of the rows, and dirty values in any field."""
    rng, shop = random.Random(seed), ShopBuilder()
    row_ids = iter(rng.sample(range(1, 1 << 50), 2000))

    def add_row(feed, **fields):
        fields = {
            name: rng.choice(_DIRTY_VALUES) if rng.random() < 0.02 else value
            for name, value in fields.items()
        }
        shop.add(
            feed,
            rng.choice(_LOAD_TIMES),
            rng.choice((1,) * 15 + (2, 5)),
            next(row_ids),
            **fields
        )

    def random_skewed_key(max_key):
        return 1 if rng.random() < 1 / 3 else rng.randint(-1, max_key)

    def random_date():
        return date(2024, 11, 20) + timedelta(rng.randint(0, 60))

    def random_country():
        return rng.choice(("belmora", "BELMORA ", "île-marenne", "port d'avrel", "N/A"))

    def random_channel():
        return rng.choice(("Webshop", " Webshop", "webshop", "Phone App", "Phone App"))

    for _ in range(70):
        age_range = rng.choice(("65+", "18-24", ""))
        add_row(
            "customers",
            customer_id=random_skewed_key(25),
            country=random_country(),
            age_range=age_range,
            signup_date=random_date(),
        )
    for _ in range(50):
        add_row(
            "products",
            product_id=random_skewed_key(14),
            product_name=rng.choice(
                ("Tee", "tee", 'Say "hi",\nagain', "Écru 🧦", "Coat", "")
            ),
            category=rng.choice(("tank-tops", "TANK-TOPS", "Jeans", "Socks", "")),
            brand=rng.choice(("Quorvel", "l'ulokov")),
            cost_price=rng.choice(("4.00", "0", "6.125", "9.99", "11")),
        )
    for _ in range(120):
        total = rng.choice(("10.00", "10.01", "20", "0", "35.50"))
        sale_id = rng.randint(1, 90) if rng.random() < 0.9 else 2
        add_row(
            "sales",
            sale_id=sale_id,
            customer_id=random_skewed_key(27),
            channel=random_channel(),
            total_amount=total,
            sale_date=random_date(),
            country=random_country(),
            discounted=rng.choice("01"),
        )
    for _ in range(400):
        add_row(
            "salesitems",
            item_id=rng.randint(1, 900),
            sale_id=random_skewed_key(95),
            product_id=random_skewed_key(15),
            quantity=rng.randint(1, 4),
            discount_percent=rng.choice(("0%", "12.5%", "30")),
            discounted=rng.choice(("0", "yes")),
            item_total=rng.choice(("10.00", "0", "25.50", "300")),
            sale_date=random_date(),
            channel=random_channel(),
            channel_campaigns=rng.choice(
                ("", "ÉTÉ DAYS", "winter", "Newsletter", "webshop")
            ),
        )
    for _ in range(120):
        add_row(
            "stock",
            product_id=random_skewed_key(15),
            country=random_country(),
            stock_quantity=rng.choice((0, 3, 9, 10, 40)),
        )
    for _ in range(14):
        start_date = random_date()
        add_row(
            "campaigns",
            campaign_id=random_skewed_key(8),
            campaign_name=rng.choice(("Été Days", "Winter", "Newsletter")),
            start_date=start_date,
            end_date=start_date + timedelta(rng.choice((-1, 0, 5, 20, 900))),
            channel=rng.choice(("Newsletter", "Webshop", "")),
            discount_type=rng.choice(("fixed", "Percentage")),
        )
    for _ in range(6):
        add_row(
            "channels",
            channel=random_channel(),
            description=rng.choice(("", "First", "Second")),
        )
    return shop
