"""JSON serialization of plans, so teams can keep their own plans under version control."""

import json
from dataclasses import fields, is_dataclass
from typing import Any

from carveout.errors import PlanError
from carveout.plans.model import (
    Assign,
    Directory,
    Entitlement,
    Home,
    Hop,
    Reassign,
    Reference,
    Route,
    SplitPlan,
    TableRule,
    TenantValue,
)

# Dataclass to deserialize into for each attribute that holds a nested object or a list of them.
_ATTRIBUTE_TYPES = {
    "directory": Directory,
    "home": Home,
    "references": Reference,
    "routes": Route,
    "path": Hop,
    "entitlement": Entitlement,
    "reassign": Reassign,
    "assign": Assign,
}


def plan_to_json(plan: SplitPlan) -> str:
    """Serialize a plan to JSON, omitting attributes that have their default value."""
    return json.dumps(plan, default=_encode, indent=2, ensure_ascii=False)


def plan_from_json(text: str) -> SplitPlan:
    """Deserialize a plan from JSON. Unknown attributes raise an error instead of being ignored."""
    try:
        return _decode(SplitPlan, json.loads(text))
    except (TypeError, ValueError, KeyError, AttributeError) as error:
        raise PlanError(f"not a valid plan: {error}") from error


def _encode(part: Any) -> Any:
    if isinstance(part, TenantValue):
        return {"tenant": part.value}
    if not is_dataclass(part):
        raise TypeError(f"{part!r} can't be part of a plan")
    field_values = ((field, getattr(part, field.name)) for field in fields(part))
    return {
        field.name: value for field, value in field_values if value != field.default
    }


def _decode(part: type, data: dict[str, Any]) -> Any:
    return part(
        **{name: _decode_attribute(name, value) for name, value in data.items()}
    )


def _decode_attribute(name: str, value: Any) -> Any:
    if name == "rules":
        return {table: _decode(TableRule, rule) for table, rule in value.items()}
    if name == "value" and isinstance(value, dict):
        return TenantValue(value["tenant"])
    if name not in _ATTRIBUTE_TYPES or value is None:
        return value
    if isinstance(value, list):
        return tuple(_decode(_ATTRIBUTE_TYPES[name], item) for item in value)
    return _decode(_ATTRIBUTE_TYPES[name], value)
