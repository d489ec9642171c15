"""Check the data model against independently listed constraints to catch declaration errors."""

from tillbook.model import MODEL, RuleKind, group_by_dependency_level


def get_rule_conditions(kind):
    return {
        f"{name}.{rule.condition}"
        for name, spec in MODEL.items()
        for rule in spec.rules(kind)
    }


def fields():
    return {
        f"{name}.{field.name}": field
        for name, spec in MODEL.items()
        for field in spec.fields
    }


def test_column_count_and_nullability():
    assert (len(MODEL), len(fields())) == (13, 70)
    nullable_columns = [name for name, field in fields().items() if not field.required]
    assert nullable_columns == ["inventory.restocked_on"]


def test_range_constraints():
    assert get_rule_conditions(RuleKind.RANGE) == {
        "employees.salary > 0",
        "suppliers.lead_time_days > 0",
        "suppliers.rating BETWEEN 1.0 AND 5.0",
        "products.unit_cost > 0",
        "products.list_price > 0",
        "order_lines.quantity > 0",
        "order_lines.unit_price > 0",
        "order_lines.discount_pct BETWEEN 0 AND 100",
        "payments.amount > 0",
        "inventory.on_hand >= 0",
        "inventory.min_stock >= 0",
        "refunds.amount > 0",
        "campaigns.budget > 0",
    }


def test_allowed_values():
    assert {
        name: "|".join(field.values) for name, field in fields().items() if field.values
    } == {
        "customers.segment": "VIP|regular|new",
        "sales_orders.status": "pending|completed|cancelled|returned",
        "sales_orders.channel": "store|online",
        "payments.method": "cash|card|transfer",
        "refunds.reason": "defective|wrong item|below expectations|shipping damage|other",
        "campaigns.campaign_type": "email|social|SMS|direct discount",
        "campaigns.channel": "store|online|both",
    }


def test_max_string_lengths():
    max_lengths = {
        name: [field.max_length for field in spec.fields if field.max_length]
        for name, spec in MODEL.items()
    }
    assert {name: limits for name, limits in max_lengths.items() if limits} == {
        "stores": [100, 100, 50],
        "customers": [150, 20, 100],
        "employees": [150, 100],
        "categories": [100, 100],
        "suppliers": [150, 100],
        "products": [150],
        "sales_orders": [20, 20],
        "payments": [20],
        "refunds": [50],
        "campaigns": [150, 50, 20],
    }


def test_column_defaults_and_row_level_rule():
    assert {
        name: field.default for name, field in fields().items() if field.default
    } == {
        "employees.active": "true",
        "order_lines.discount_pct": "0.00",
        "campaign_contacts.responded": "false",
    }
    assert get_rule_conditions(RuleKind.ROW) == {"campaigns.ends_on >= starts_on"}


def test_foreign_key_names_match_parent_primary_keys():
    foreign_keys = [field for field in fields().values() if field.parent]
    assert len(foreign_keys) == 15
    assert all(MODEL[field.parent].key == [field.name] for field in foreign_keys)


def test_parent_tables_have_lower_dependency_level():
    levels = group_by_dependency_level(list(MODEL.values()))
    level_by_table = {
        spec.name: index for index, level in enumerate(levels) for spec in level
    }
    assert level_by_table.keys() == MODEL.keys()
    for name, spec in MODEL.items():
        assert all(
            level_by_table[field.parent] < level_by_table[name]
            for field in spec.foreign_keys
        )
