"""Row factories and writers for input tables. Tests specify only the relevant fields. All data is synthetic."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablekeep.sources.schemas import INPUT_SCHEMAS

at = datetime.fromisoformat


def film(film_id, title=None, **values) -> dict:
    defaults = {
        "release_year": 2018,
        "language_id": 1,
        "language_name": "English",
        "rating": "G",
    }
    rental_terms = {
        "rental_duration": 3,
        "rental_rate": "2.99",
        "last_update": "2020-01-01",
    }
    return {
        "film_id": film_id,
        "title": title or f"Film {film_id}",
        **defaults,
        **rental_terms,
        **values,
    }


def person(person_id, role, name=None, **values) -> dict:
    first_name, last_name = (name or f"First{person_id} Last{person_id}").split(" ", 1)
    return {
        "person_id": person_id,
        "role": role,
        "first_name": first_name,
        "last_name": last_name,
        **values,
    }


def cast(actor_id, film_id, last_update="2020-01-01") -> dict:
    return {"actor_id": actor_id, "film_id": film_id, "last_update": last_update}


def store(store_id, address=None, address2=None, **values) -> dict:
    address = address or f"{store_id} Main Road"
    return {
        "store_id": store_id,
        "address_id": store_id + 100,
        "address": address,
        "address2": address2,
        **values,
    }


def copy(inventory_id, film_id, store_id=1) -> dict:
    return {
        "inventory_id": inventory_id,
        "film_id": film_id,
        "store_id": store_id,
        "last_update": "2020-01-01",
    }


def rental(
    rental_id, inventory_id=1, start="2017-06-01", end=None, customer_id=1, staff_id=20
) -> dict:
    ids = {
        "rental_id": rental_id,
        "inventory_id": inventory_id,
        "customer_id": customer_id,
        "staff_id": staff_id,
    }
    return {**ids, "rental_date": start, "return_date": end, "last_update": start}


def payment(
    payment_id,
    rental_id=1,
    amount="2.99",
    time="2017-06-01",
    customer_id=1,
    staff_id=20,
) -> dict:
    ids = {
        "payment_id": payment_id,
        "rental_id": rental_id,
        "customer_id": customer_id,
        "staff_id": staff_id,
    }
    return {**ids, "amount": amount, "payment_date": time}


def offer(feed_id, title, actors=(), **values) -> dict:
    defaults = {
        "rental_duration": 7,
        "rental_rate": "4.99",
        "rating": "PG",
        "special_features": ["Stills"],
    }
    return {"feed_id": feed_id, "title": title, "actors": actors, **defaults, **values}


def account(user_id, **values) -> dict:
    credentials = {
        "username": f"user{user_id}",
        "email": f"user{user_id}@mail.example",
        "password_hash": "made-up",
    }
    return {
        "user_id": user_id,
        **credentials,
        "status": "active",
        "created_at": "2018-01-01",
        **values,
    }


def post(post_id, user_id=1, **values) -> dict:
    defaults = {
        "content": f"post {post_id}",
        "visibility": "public",
        "created_at": "2019-01-01",
    }
    return {"post_id": post_id, "user_id": user_id, **defaults, **values}


def comment(comment_id, parent=None, **values) -> dict:
    defaults = {
        "post_id": 1,
        "user_id": 1,
        "content": f"comment {comment_id}",
        "created_at": "2019-02-01",
    }
    return {"comment_id": comment_id, "parent_comment_id": parent, **defaults, **values}


def action(action_id, kind, username="user1", **values) -> dict:
    return {
        "action_id": action_id,
        "kind": kind,
        "username": username,
        "created_at": "2019-03-01",
        **values,
    }


def follow(action_id, username, followed_username, status="accepted", **values) -> dict:
    return action(
        action_id,
        "follow",
        username,
        followed_username=followed_username,
        status=status,
        **values,
    )


def _coerce_value(value, kind: pa.DataType):
    """Parse strings for timestamp and decimal columns, and return other values unchanged."""
    if isinstance(value, str) and pa.types.is_timestamp(kind):
        return at(value)
    return (
        Decimal(value)
        if isinstance(value, str) and pa.types.is_decimal(kind)
        else value
    )


def add_file(input_dir: str | Path, table_name: str, rows: Iterable[dict]) -> None:
    """Append the rows to an input table as a new Parquet file."""
    schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[table_name]))
    records = [
        {
            key: _coerce_value(value, schema.field(key).type)
            for key, value in row.items()
        }
        for row in rows
    ]
    table_dir = Path(input_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet",
    )


def write_input(input_dir: Path, rows_by_table: Mapping[str, Iterable[dict]]) -> str:
    for table_name in INPUT_SCHEMAS:
        add_file(input_dir, table_name, rows_by_table.get(table_name, []))
    return str(input_dir)
