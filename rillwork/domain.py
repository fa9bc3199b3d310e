"""Domain model: the entities stored in the topics and the database, and their operations."""

from __future__ import annotations

from dataclasses import dataclass

SERVER = "dbserver1"
DATABASE = "mydb"


@dataclass(frozen=True)
class Field:
    """An entity field and its names in entity JSON, the database table and CDC events."""

    name: str
    type: str = "string"
    column_name: str | None = None
    event_name: str | None = None
    choices: tuple[str, ...] = ()

    @property
    def column(self) -> str:
        return self.column_name or self.name

    @property
    def in_events(self) -> str:
        return self.event_name or self.name


@dataclass(frozen=True)
class Entity:
    """A record type. `name` is also its topic name and database table name."""

    name: str
    dump: str
    fields: tuple[Field, ...]

    @property
    def change_topic(self) -> str:
        return f"{SERVER}.{DATABASE}.{self.name}"


MEMBER = Entity(
    "Member",
    "db_members",
    (
        Field("id", "bigint"),
        Field("firstname", event_name="firstName"),
        Field("lastname", event_name="lastName"),
        Field("gender", choices=("MALE", "FEMALE", "THIRD")),
        Field("phone"),
        Field(
            "maritalStatus",
            column_name="marital_status",
            choices=("MARRIED", "SINGLE", "DIVORCED", "WIDOWED"),
        ),
        Field("teamId", "bigint", column_name="team_id"),
        Field("age", "int"),
        Field("role", choices=("DEVELOPER", "QA", "ARCHITECT", "MANAGER")),
    ),
)
ADDRESS = Entity(
    "Address",
    "db_addresses",
    (
        Field("id", "bigint"),
        Field("streetName", column_name="street_name"),
        Field("streetAddress", column_name="street_address"),
        Field("city"),
        Field("state"),
        Field("country"),
    ),
)
TEAM = Entity("Team", "db_teams", (Field("id", "bigint"), Field("name")))

ENTITIES = (MEMBER, ADDRESS, TEAM)

# Operation names in action events, grouped by whether they upsert or delete a row.
UPSERT_OPERATIONS = (
    "NEW_TEAM",
    "NEW_MEMBER",
    "TEAM_NAME_CHANGE",
    "NEW_MARITAL_STATUS",
    "CHANGE_PHONE",
    "CHANGE_ADDRESS_IN_TOWN",
    "CHANGE_CITY",
    "CHANGE_COUNTRY",
    "CHANGE_GENDER",
    "CHANGE_TEAM",
    "CHANGE_ROLE",
    "ANNIVERSARY",
)
DELETE_OPERATIONS = ("DELETE_TEAM", "DELETE_MEMBER")

ACTION_TOPIC = "RandomProducerAction"
METRIC_TOPIC = "telegraf"
TABLE_TOPIC_PREFIX = "mysql-"

# CDC topics for two additional tables whose events embed a schema.
MEMBER_CDC_TOPIC = f"{SERVER}.{DATABASE}.member"
TEAM_CDC_TOPIC = f"{SERVER}.{DATABASE}.team"
