"""Statistical models. Feature engineering, training and inference run on Spark; only fitted parameters are collected."""
