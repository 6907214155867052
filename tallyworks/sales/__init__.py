"""Vehicle sales: loading landed CSV files into ORC, merging corrections, reports and a deal-size model."""
