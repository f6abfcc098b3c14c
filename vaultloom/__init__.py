"""Load event logs into a Data Vault on Spark, maintain its integrity, and build reports from it."""

from vaultloom.functions.keys import COMPACT, PORTABLE, WIDE
from vaultloom.session import build_session
from vaultloom.sources.delimited import Field, RecordFormat, accepted, rejected
from vaultloom.sources.scratch import scratch_scope
from vaultloom.sources.tables import Namespace
from vaultloom.vault.audit import IntegrityError, verify_integrity
from vaultloom.vault.model import Hub, Link, LoadStamp, Role, Satellite, VaultModel
from vaultloom.vault.staging import Staging
from vaultloom.vault.store import KeyCollisionError, UnresolvedRowsError, Vault

__version__ = "0.2.0"

__all__ = [
    "COMPACT",
    "PORTABLE",
    "WIDE",
    "Field",
    "Hub",
    "IntegrityError",
    "KeyCollisionError",
    "Link",
    "LoadStamp",
    "Namespace",
    "RecordFormat",
    "Role",
    "Satellite",
    "Staging",
    "UnresolvedRowsError",
    "Vault",
    "VaultModel",
    "accepted",
    "build_session",
    "rejected",
    "scratch_scope",
    "verify_integrity",
]
