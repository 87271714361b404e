"""Job plans: each public function reads a folder of tables and returns the
DataFrame of one report or change, ready to show, count or write."""
