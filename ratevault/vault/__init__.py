"""The warehouse jobs: extraction, staging, vault loads, the mart and migrations."""
