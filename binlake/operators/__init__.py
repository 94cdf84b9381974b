"""DataFrame -> DataFrame operators over change feeds and line streams."""
