"""Schemas and constraints for the thirteen social network tables."""

from tablekeep.specs import LOAD_TIME, Check, Field, ForeignKey, OnDelete, TableSpec

# Allowed column values.
REACTION_TYPES = {"like": 1, "love": 2, "laugh": 3}
VISIBILITIES = ("public", "friends", "private")
FOLLOW_STATUSES = ("pending", "accepted", "blocked")
EARLIEST_DATE = "2000-01-01"

CREATED_AT = Field("created_at", "timestamp_ntz", required=True, default=LOAD_TIME)


def date_check(table: str) -> Check:
    return Check(f"{table}_date", f"created_at >= TIMESTAMP_NTZ '{EARLIEST_DATE}'")


def _id(name: str, data_type: str = "bigint") -> Field:
    return Field(name, data_type, required=True)


def _generated_id(name: str, data_type: str = "bigint") -> Field:
    return Field(name, data_type, required=True, generated=True)


def _text(name: str, max_length: int | None = None, required: bool = True) -> Field:
    return Field(name, "string", required, max_length)


def _user_fk(column: str = "user_id") -> ForeignKey:
    return ForeignKey(column, "user_account", "user_id", OnDelete.CASCADE)


_POST_FK = ForeignKey("post_id", "post", "post_id", OnDelete.CASCADE)
_REACTION_TYPE_FK = ForeignKey(
    "reaction_type_id", "reaction_type", "reaction_type_id", OnDelete.RESTRICT
)

USER_ACCOUNT = TableSpec(
    "user_account",
    (
        _generated_id("user_id"),
        _text("username", 30),
        _text("email", 255),
        _text("password_hash", 255),
        _text("full_name", 100, required=False),
        Field("date_of_birth", "date"),
        _text("status", 20),
        CREATED_AT,
    ),
    primary_key=("user_id",),
    unique_keys=(("username",), ("email",)),
)

USER_SETTINGS = TableSpec(
    "user_settings",
    (
        _id("user_id"),
        Field("language_code", "string", max_length=5, padded=True),
        _text("timezone", 60, required=False),
        Field("is_private", "boolean", required=True, default="false"),
        Field("allow_tagging", "boolean", required=True, default="true"),
    ),
    primary_key=("user_id",),
    foreign_keys=(_user_fk(),),
)

REACTION_TYPE = TableSpec(
    "reaction_type",
    (_generated_id("reaction_type_id", "smallint"), _text("name", 20)),
    primary_key=("reaction_type_id",),
    unique_keys=(("name",),),
)

LOCATION = TableSpec(
    "location",
    (
        _generated_id("location_id"),
        _text("city", 100, required=False),
        _text("country", 100, required=False),
        Field("latitude", "decimal(9,6)"),
        Field("longitude", "decimal(9,6)"),
    ),
    primary_key=("location_id",),
)

POST = TableSpec(
    "post",
    (
        _generated_id("post_id"),
        _id("user_id"),
        _text("content"),
        _text("visibility", 15),
        CREATED_AT,
        Field("location_id", "bigint"),
    ),
    primary_key=("post_id",),
    foreign_keys=(
        _user_fk(),
        ForeignKey("location_id", "location", "location_id", OnDelete.SET_NULL),
    ),
    checks=(
        date_check("post"),
        Check.one_of("post_visibility", "visibility", VISIBILITIES),
    ),
    natural_key=("user_id", "content"),
)

POST_MEDIA = TableSpec(
    "post_media",
    (
        _generated_id("media_id"),
        _id("post_id"),
        _text("media_url", 500),
        _text("media_type", 20),
        Field("width", "int"),
        Field("height", "int"),
    ),
    primary_key=("media_id",),
    foreign_keys=(_POST_FK,),
    checks=(Check("media_size", "least(width, height) >= 0"),),
    natural_key=("post_id", "media_url"),
)

HASHTAG = TableSpec(
    "hashtag",
    (_generated_id("hashtag_id"), _text("tag_text", 100)),
    primary_key=("hashtag_id",),
    unique_keys=(("tag_text",),),
)

POST_HASHTAG = TableSpec(
    "post_hashtag",
    (_id("post_id"), _id("hashtag_id"), CREATED_AT),
    primary_key=("post_id", "hashtag_id"),
    foreign_keys=(
        _POST_FK,
        ForeignKey("hashtag_id", "hashtag", "hashtag_id", OnDelete.CASCADE),
    ),
)

COMMENT = TableSpec(
    "comment",
    (
        _generated_id("comment_id"),
        _id("post_id"),
        _id("user_id"),
        _text("content"),
        Field("parent_comment_id", "bigint"),
        CREATED_AT,
    ),
    primary_key=("comment_id",),
    foreign_keys=(
        _POST_FK,
        _user_fk(),
        ForeignKey("parent_comment_id", "comment", "comment_id", OnDelete.CASCADE),
    ),
    checks=(Check("comment_blank", "trim(content) <> ''"), date_check("comment")),
    natural_key=("post_id", "user_id", "content"),
)

POST_REACTION = TableSpec(
    "post_reaction",
    (_id("post_id"), _id("user_id"), _id("reaction_type_id", "smallint"), CREATED_AT),
    primary_key=("post_id", "user_id"),
    foreign_keys=(_POST_FK, _user_fk(), _REACTION_TYPE_FK),
    checks=(Check("reaction_type", "reaction_type_id > 0"),),
)

COMMENT_REACTION = TableSpec(
    "comment_reaction",
    (
        _id("comment_id"),
        _id("user_id"),
        _id("reaction_type_id", "smallint"),
        CREATED_AT,
    ),
    primary_key=("comment_id", "user_id"),
    foreign_keys=(
        ForeignKey("comment_id", "comment", "comment_id", OnDelete.CASCADE),
        _user_fk(),
        _REACTION_TYPE_FK,
    ),
    checks=(date_check("comment_reaction"),),
)

FOLLOW = TableSpec(
    "follow",
    (_id("follower_user_id"), _id("followed_user_id"), _text("status", 15), CREATED_AT),
    primary_key=("follower_user_id", "followed_user_id"),
    foreign_keys=(_user_fk("follower_user_id"), _user_fk("followed_user_id")),
    checks=(
        Check.one_of("follow_status", "status", FOLLOW_STATUSES),
        date_check("follow"),
    ),
)

SHARE = TableSpec(
    "share",
    (
        _generated_id("share_id"),
        _id("post_id"),
        _id("user_id"),
        _text("message", 280, required=False),
        CREATED_AT,
    ),
    primary_key=("share_id",),
    unique_keys=(("post_id", "user_id"),),
    foreign_keys=(_POST_FK, _user_fk()),
    checks=(date_check("share"),),
)

SOCIAL_TABLES = (
    USER_ACCOUNT,
    USER_SETTINGS,
    REACTION_TYPE,
    LOCATION,
    POST,
    POST_MEDIA,
    HASHTAG,
    POST_HASHTAG,
    COMMENT,
    POST_REACTION,
    COMMENT_REACTION,
    FOLLOW,
    SHARE,
)
