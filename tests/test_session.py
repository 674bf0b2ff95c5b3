"""Where jobs keep intermediate results."""

from unittest.mock import patch

from dockweather.session import checkpoint_dir


def test_folder_given_to_the_context_serves_where_the_setting_is_absent(spark):
    checkpoint_dir(spark)
    with patch.object(type(spark.conf), "get", return_value=None):
        assert checkpoint_dir(spark) == spark.sparkContext.getCheckpointDir()
