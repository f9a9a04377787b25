SELECT latest_month FROM latest
