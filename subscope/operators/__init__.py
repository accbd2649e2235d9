"""DataFrame -> DataFrame operators over the prepared event table."""
