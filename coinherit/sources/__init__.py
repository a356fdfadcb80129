"""Readers and writers: VCF, panels, SNP lists, merge tables, LD reports and Parquet stores."""
