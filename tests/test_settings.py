import pytest

from reelatlas import Settings


@pytest.mark.parametrize(
    ("name", "value"),
    [
        ("pages", 0),
        ("max_terms", 5000),
        ("neighbours", 1),
        ("min_dist", 1.5),
        ("epochs", 0),
        ("layout_start", "random"),
        ("clusters", 0),
        ("seed", -1),
    ],
)
def test_invalid_value_raises_error_with_setting_name(name, value):
    with pytest.raises(ValueError, match=name):
        Settings(**{name: value})
