"""Edge-case rows for every input table.

All data here, including the accounts and the deliberately invalid values, is synthetic test data.
"""

from decimal import Decimal

from tests.inputs import (
    account,
    action,
    cast,
    comment,
    copy,
    film,
    follow,
    offer,
    payment,
    person,
    post,
    rental,
    store,
)

BIG_ID = 2**40
TRIAL = "2017-03-15 10:00"
TRIAL_PAID = "2017-03-15 10:05"
# (ID, day) pairs for 40 additional rentals that make the first customer count as active.
REGULAR_DAYS = list(enumerate([*range(1, 29), *range(1, 13)], start=100))


def _place(city, country, latitude=None) -> dict:
    return {
        "city": city,
        "country": country,
        "latitude": latitude and Decimal(latitude),
    }


FILMS = [
    film(
        1,
        "Twin",
        release_year=2017,
        categories=["ANIMATION", "Drama", "drama"],
        length=90,
        rating="pg",
    ),
    film(
        2,
        "Twin",
        release_year=2019,
        categories=["Animation", None],
        rental_duration=7,
        rental_rate="4.99",
    ),
    film(
        3,
        "twin",
        release_year=2018,
        categories=["animation", "Travel"],
        rating=None,
        language_id=7,
        length=120,
    ),
    film(
        4,
        "Cheap",
        categories=["Animation"],
        rental_rate="1.00",
        rating="X",
        special_features=["Stills", "Stills"],
    ),
    film(
        5,
        " Padded",
        categories=[" Animation"],
        language_name="ENGLISH",
        language_id=0,
        replacement_cost="20.00",
    ),
    film(6, "Éclair", release_year=None, categories=["Documentary"], rating="NC-17"),
    film(
        7,
        "Zebra 🎬",
        release_year=2001,
        categories=[],
        language_name="French",
        language_id=2,
    ),
    film(8, "Zebra ￮", release_year=2002),
    film(9, "Old", release_year=1990),
    film(10, "Older", release_year=1985),
    film(BIG_ID, "Late", release_year=2007, categories=["Animation"]),
]

PEOPLE = [
    person(1, "customer", "Counter Guest"),
    person(2, "customer", "Counter Guest", email="", last_update="2019-01-01"),
    person(3, "customer", "Never Rents", email="never@mail.example", store_id=2),
    person(10, "actor", "Ann Lee"),
    person(11, "actor", "Ann Lee"),
    person(12, "actor", "ANN LEE"),
    person(13, "actor", "Žöfi O'Hara"),
    person(14, "actor", "No Film"),
    person(20, "staff", "Sam Clerk", store_id=1),
    person(21, "staff", "Sam Clerk", store_id=2),
    person(22, "staff", "No Store"),
]

CASTS = [
    *(cast(10, film_id) for film_id in (7, 8, BIG_ID, 6, 7)),
    *(cast(11, film_id) for film_id in (1, 2, 6, 7, 9, 10)),
    *(cast(12, film_id) for film_id in (1, 2, 3)),
    cast(12, 1, "2020-05-05"),
    cast(13, 6),
    cast(14, BIG_ID + 5),
    cast(1, 3),
    cast(99, 4),
]

STORES = [
    store(1, "1 Quay", "Unit 2"),
    store(2, "1 Quay", "Unit 2", address_id=101),
    store(3, address2=""),
    store(4),
]

COPIES = [
    copy(1, 1),
    copy(2, 1),
    copy(3, 1, 2),
    copy(4, 2),
    copy(5, 3, 3),
    copy(6, 6, 77),
    copy(7, 404, 2),
    copy(8, 9, 4),
    copy(9, 4),
]

RENTALS = [
    rental(1, 1, TRIAL, "2017-03-18 10:00"),
    rental(2, 1, TRIAL, "2017-03-18 10:00:00.000001"),
    rental(3, 1, "2017-03-18 10:00", "2017-03-22 10:00", customer_id=2),
    rental(4, 4, TRIAL, customer_id=2),
    rental(5, 3, "2017-03-12 02:30", "2017-03-01"),
    rental(6, 3, "2020-01-01", "2020-01-01 00:00:00.500000"),
    rental(7, 5, "2017-12-31 23:59:59.999999", "2019-06-01"),
    rental(8, 6, "2017-12-31 23:59:59.999999"),
    rental(9, 7, "2021-01-01", "2021-01-02", customer_id=50),
    rental(10, 404, "2016-01-31", "2016-12-31 23:59:59"),
    rental(11, 8, "2016-01-31", "2017-01-01"),
    *(
        rental(row_id, 2, f"2018-03-{day:02d} 12:00", f"2018-03-{day + 1:02d} 13:00")
        for row_id, day in REGULAR_DAYS
    ),
]

PAYMENTS = [
    payment(1, 1, time=TRIAL_PAID),
    payment(2, 1, "1.00", TRIAL_PAID),
    payment(3, 1, "0.50", "2017-04-01"),
    payment(4, 3, "9.00", "2017-03-31 23:59:59.999999", customer_id=2),
    payment(5, None, "5.00", TRIAL_PAID, staff_id=22),
    payment(6, None, "5.00", TRIAL_PAID, staff_id=22),
    payment(7, 5, "-2.99", "2017-12-30", staff_id=21),
    payment(8, 7, "4.00", "2017-12-30", staff_id=21),
    payment(9, 8, "0.00", "2017-12-31", staff_id=21),
    payment(10, 7, "100.00", "2018-01-01", staff_id=21),
    payment(11, 9000, time="2017-12-31"),
    payment(12, 10, time="2016-02-01"),
    payment(13, 10, time="2016-02-01 00:00:00.000001"),
    payment(14, 9, time="2018-05-01", staff_id=3),
    *(
        payment(row_id, row_id, time=f"2018-03-{day:02d} 12:00:01.9")
        for row_id, day in REGULAR_DAYS
    ),
]

OFFERS = [
    offer(
        1,
        "Twin",
        [("ann", "lee"), ("Ann", "Lee"), None, ("New", None), ("Sam", "Clerk")],
        description="a",
    ),
    offer(
        2,
        "TWIN",
        None,
        rental_rate="2.99",
        rental_duration=3,
        rating="pg",
        description="a",
    ),
    offer(
        3, "Fresh", [("New", "Face"), ("NEW", "FACE"), ("New", "Face")], description="b"
    ),
    offer(
        3, "Fresh", [("New", "Face"), ("NEW", "FACE"), ("New", "Face")], description="b"
    ),
    offer(4, "Fresh", rating=None, description="c"),
    offer(5, None, [("Only", "Cast")], description="c"),
    offer(6, "éCLAIR", [("žÖFI", "o'hara")]),
    offer(7, "Éclair", rental_rate=None),
    offer(8, "Padded", rental_duration=None),
    offer(BIG_ID, "Cheap"),
]

ACCOUNTS = [
    account(1, settings={"language_code": "en"}),
    account(1, settings={"language_code": "en"}),
    account(2, settings={"language_code": "en-GB ", "is_private": True}),
    account(3, created_at=None, settings={}),
    account(4, username="user1", email="fresh@mail.example"),
    account(
        5,
        email="fresh@mail.example",
        settings={"language_code": "🎬", "allow_tagging": False},
    ),
    account(6, email="user2@mail.example"),
    account(7, username="é" * 31),
    account(8, username="é" * 30, email="user7@mail.example"),
    account(9, username=None, email=None),
    account(10, username=None, email=None, status="closed"),
    account(11, username="User1", status="closed"),
    account(BIG_ID, username="user3", status="closed"),
]

FIRST_POST = post(
    1,
    place=_place("Arn", "Velmoria"),
    hashtags=["#a", "#A", "#a"],
    media=[("u", "image", 0, None), ("u", "gif", 1, 1)],
)

POSTS = [
    FIRST_POST,
    FIRST_POST,
    post(
        2, content="post 1", place=_place("Arn", "Velmoria", "1.5"), hashtags=["#dup"]
    ),
    post(
        3,
        2,
        content="",
        created_at=None,
        place=_place("Arn", None),
        hashtags=[None, "#" * 100],
    ),
    post(
        4,
        2,
        created_at="2000-01-01",
        place=_place("Arn", None, "2.5"),
        hashtags=["#" * 101],
        media=[],
    ),
    post(
        5,
        content="again",
        created_at="1999-12-31 23:59:59.999999",
        place=_place(None, "Velmoria"),
    ),
    post(
        6,
        content="again",
        place=_place("x" * 101, "velmoria"),
        media=[("u", "a", -1, None), ("u", "b", 2, 2), None],
    ),
    post(7, 404, content="one\r\ntwo\rthree\n\nlines"),
    post(8, None, visibility="Public"),
    post(9, 11, content=None, visibility=None, media=[("v" * 501, None, None, -1)]),
    post(10, 6),
]

COMMENTS = [
    comment(1),
    comment(2, 1, content="\t"),
    comment(2, 1, content="\t"),
    comment(3, 1, content="  "),
    comment(4, 3, user_id=2),
    comment(5, 4, content=None),
    comment(6, 5, post_id=3),
    comment(7, 7),
    comment(8, 9),
    comment(9, 8, created_at=None),
    comment(10, 9),
    comment(11, 404),
    comment(12, 11, content="comment 1"),
    comment(13, 14, user_id=11),
    comment(14, 13, content=""),
    comment(15, post_id=404, user_id=404),
    comment(16, user_id=404),
    comment(17, post_id=None),
    comment(18, 1, post_id=9, created_at="1970-01-01"),
    *(comment(comment_id, comment_id - 1) for comment_id in range(19, 30)),
]

ACTIONS = [
    action(1, "post_reaction", post_id=1, reaction="Like"),
    action(2, "post_reaction", post_id=1, reaction="love", created_at="1970-01-01"),
    action(3, "post_reaction", post_id=1, reaction="like"),
    action(3, "post_reaction", post_id=1, reaction="like"),
    action(4, "post_reaction", None, post_id=404, reaction="laugh", created_at=None),
    action(5, "post_reaction", "ghost", reaction=None),
    action(
        6, "comment_reaction", comment_id=4, reaction="like", created_at="1999-01-01"
    ),
    action(7, "comment_reaction", comment_id=4, reaction="laugh"),
    action(
        8, "comment_reaction", "user2", comment_id=2, reaction="love", created_at=None
    ),
    action(9, "share", post_id=1, message="m" * 281),
    action(10, "share", post_id=1, message="🎬" * 280, comment_id=3),
    action(11, "share", "user2", post_id=9),
    action(12, "share", "user6", post_id=1, created_at="2000-01-01"),
    follow(13, "user1", "user2", "pending"),
    follow(14, "user1", "user2", created_at="2020-01-01"),
    follow(15, "user2", "user1"),
    follow(16, "user2", "user3", created_at=None),
    follow(17, "user2", "User1", created_at="1999-01-01"),
    follow(18, "user1", "user3", None),
    follow(19, "user1", "user1"),
    follow(20, "ghost", "zombie", created_at="2020-06-01"),
    follow(21, "user3", None, "Accepted"),
    follow(22, "User1", "user2", "pending"),
]

NEXT_ACCOUNTS = [
    account(0, username="user2"),
    account(
        2,
        username="renamed",
        email="renamed@mail.example",
        settings={"is_private": True},
    ),
    account(9),
    account(20, username="renamed", created_at=None, settings={"is_private": True}),
    account(20, username="renamed", created_at=None, settings={"is_private": True}),
    account(21, email="user1@mail.example"),
    account(22, status=None),
]

NEXT_POSTS = [
    post(0, content="post 1"),
    post(1, content="edited", hashtags=["#edit"], place=_place("Bel", "Ostia")),
    post(
        20,
        20,
        hashtags=["#a", "#New"],
        place=_place("Bel", "Ostia"),
        media=[("m", "image", 1, 1)],
    ),
    post(21, 21),
    post(22, None),
    post(23, 4, created_at=None),
]


def _to_activity_row(row: dict) -> dict:
    """Convert a comment or action to the activity schema used by the second batch."""
    id_col = "action_id" if "kind" in row else "comment_id"
    return {"activity_id": row[id_col], "kind": "comment"} | {
        name: row[name] for name in row.keys() - {id_col}
    }


NEXT_ACTIVITY = [
    comment(1, content="edited"),
    comment(40, 1, user_id=20),
    comment(41, 40, post_id=20, user_id=9),
    comment(42, post_id=2, content="comment 1"),
    comment(43, post_id=23, content=" "),
    comment(44, 41, post_id=23, user_id=11),
    action(50, "post_reaction", post_id=1, reaction="laugh"),
    action(51, "post_reaction", "renamed", post_id=1, reaction="laugh"),
    follow(52, "renamed", "renamed"),
    follow(53, "user1", "user2", "blocked"),
]

EDGE_CASE_ROWS = {
    "film": FILMS,
    "person": PEOPLE,
    "film_actor": CASTS,
    "store": STORES,
    "inventory": COPIES,
    "rental": RENTALS,
    "payment": PAYMENTS,
    "film_feed": OFFERS,
    "user_account": ACCOUNTS,
    "post": POSTS,
    "post_comment": COMMENTS,
    "user_action": ACTIONS,
    "address": [
        {"address_id": 101, "address": "1 Quay"},
        {"address_id": 7, "address": "7 Home Lane"},
    ],
    "next_user_account": NEXT_ACCOUNTS,
    "next_post": NEXT_POSTS,
    "next_activity": list(map(_to_activity_row, NEXT_ACTIVITY)),
}
