"""The network's source formats and the vault tables built from them."""

from __future__ import annotations

from dataclasses import replace

from vaultloom.functions.keys import COMPACT
from vaultloom.sources.delimited import Field, RecordFormat
from vaultloom.vault.model import Hub, Link, Role, Satellite, VaultModel

# Source files expected in each delivery.
SOURCE_OBJECTS = ("dialogs.csv", "groups.csv", "users.csv", "group_log.csv")
GROUP_LOG_OBJECT = "group_log.csv"

# Maximum length of an event name in staging and in the history satellite.
STAGED_EVENT_WIDTH = 50
STORED_EVENT_WIDTH = 100

GROUP_LOG = RecordFormat(
    "group_log",
    (
        Field("group_id", "bigint", required=True),
        Field("user_id", "bigint"),
        Field("user_id_from", "bigint"),
        Field("event", "string", width=STAGED_EVENT_WIDTH),
        Field("datetime", "timestamp_ntz"),
    ),
)

USERS = Hub("h_users", "hk_user_id", "user_id")
GROUPS = Hub(
    "h_groups",
    "hk_group_id",
    "group_id",
    condition="event = 'create'",
    earliest={"registration_dt": "datetime"},
)
ACTIVITY = Link(
    "l_user_group_activity",
    "hk_l_user_group_activity",
    (Role(USERS, "user_id", "hk_user_id"), Role(GROUPS, "group_id", "hk_group_id")),
)
HISTORY = Satellite(
    "s_auth_history",
    ACTIVITY,
    {"user_id_from": "user_id_from", "event": "event", "event_dt": "datetime"},
    time="event_dt",
)
ACTIVITY_VAULT = VaultModel(GROUP_LOG, (USERS, GROUPS), (ACTIVITY,), (HISTORY,))

# The same tables with 64-bit keys, for compatibility with the legacy warehouse and its consumers.
COMPACT_VAULT = replace(ACTIVITY_VAULT, keys=COMPACT)

INVITATIONS = Link(
    "l_invitation",
    "hk_l_invitation",
    (
        Role(GROUPS, "group_id", "hk_group_id"),
        Role(USERS, "inviter_id", "hk_inviter_id"),
        Role(USERS, "invitee_id", "hk_invitee_id"),
    ),
)

DIALOGS = RecordFormat(
    "dialogs",
    (
        Field("message_id", "bigint"),
        Field("sent_at", "timestamp_ntz"),
        Field("sender_id", "bigint"),
        Field("recipient_id", "bigint"),
        Field("group_id", "bigint"),
        Field("message", "string"),
    ),
)

MESSAGES = Hub("h_messages", "hk_message_id", "message_id")
_MESSAGE = Role(MESSAGES, "message_id", "hk_message_id")
MESSAGE_SENDERS = Link(
    "l_message_sender",
    "hk_l_message_sender",
    (_MESSAGE, Role(USERS, "sender_id", "hk_user_id")),
)
MESSAGE_GROUPS = Link(
    "l_message_group",
    "hk_l_message_group",
    (_MESSAGE, Role(GROUPS, "group_id", "hk_group_id", optional=True)),
)
MESSAGE_TEXTS = Satellite(
    "s_message_text",
    MESSAGES,
    {"sent_at": "sent_at", "recipient_id": "recipient_id", "message": "message"},
    time="sent_at",
)
MESSAGE_VAULT = VaultModel(
    DIALOGS, (MESSAGES,), (MESSAGE_SENDERS, MESSAGE_GROUPS), (MESSAGE_TEXTS,)
)
