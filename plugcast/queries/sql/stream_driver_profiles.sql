SELECT * FROM driver_profiles
