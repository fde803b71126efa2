SELECT dimension, code, description, is_added FROM coded_members
