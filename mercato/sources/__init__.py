"""Sources: declared schemas, raw table readers, CSV staging and staging checks."""
