"""The queries.  Each module holds DataFrame functions, their runners taking
``(spark, tables_dir)``, and reference SQL used by the tests."""
