"""The batch jobs.

Every job takes a session and a source, which is a folder of tables or a `Catalogue`, and returns a DataFrame.
A job that writes also takes an ``output_dir`` and publishes its tables there as one new snapshot.
"""
